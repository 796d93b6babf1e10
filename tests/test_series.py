"""Tests for the time series operators, using small inputs whose results can be verified by hand."""

from decimal import Decimal

import pytest

from sheetmill.models.revisions import fit_revisions
from sheetmill.operators import gdp, investment, reports, trade
from tests.support.builders import at, build_input_df
from tests.support.spark import pick

_ = None


def to_decimal(value):
    return None if value is None else Decimal(value)


def build_trade_fact(
    month: int,
    value,
    *,
    product="Gạo",
    flow="export",
    restated=False,
    edition=0,
    row_pos=0,
    quantity=_
):
    """Build a trade fact for `month` (0 = January 2020), from that month's report or, if restated, the next."""
    report_idx = month + restated
    workbook_fields = (
        report_idx * 10 + edition,
        1,
        2020 + report_idx // 12,
        report_idx % 12 + 1,
        at(edition),
    )
    period_fields = (
        "restated" if restated else "reported",
        2020 + month // 12,
        month % 12 + 1,
    )
    return (
        *workbook_fields,
        row_pos,
        *period_fields,
        flow,
        product,
        to_decimal(quantity),
        to_decimal(value),
    )


def build_gdp_fact(
    year: int, quarter, value, *, sector="Dịch vụ", basis="current", edition=0
):
    """Build a GDP fact as published in the report for the same period."""
    workbook_fields = (
        year * 100 + (quarter or 4) * 10 + edition,
        1,
        year,
        (quarter or 4) * 3,
        at(edition),
    )
    return (
        *workbook_fields,
        len(sector),
        "reported",
        year,
        quarter,
        basis,
        sector,
        to_decimal(value),
        _,
    )


def trade_facts(spark, *facts):
    return build_input_df(spark, "trade_facts", [*facts, *facts])


def current(spark, *facts):
    return trade.get_current_figures(trade_facts(spark, *facts))


def test_restatement_supersedes_entire_table_including_later_editions(spark):
    facts = [
        build_trade_fact(0, 1),
        build_trade_fact(0, 2, edition=5),
        build_trade_fact(0, 3, edition=5, product="Chè", row_pos=1),
    ]
    facts += [
        build_trade_fact(0, _, restated=True),
        build_trade_fact(0, 4, restated=True, product="GẠO", row_pos=1),
    ]
    assert pick(current(spark, *facts), "product", "vintage", "value") == [
        ("Gạo", "restated", _)
    ]


def test_balance_excludes_assembled_cars_and_single_flow_months(spark):
    car_imports = build_trade_fact(
        0, 100, flow="import", product="Ô tô-nguyên chiếc", row_pos=1
    )
    facts = [
        car_imports,
        build_trade_fact(0, 10),
        build_trade_fact(0, 4, flow="import"),
        build_trade_fact(1, 7),
        build_trade_fact(2, 1),
        build_trade_fact(2, 3, flow="import"),
    ]
    balances = pick(
        trade.balance(current(spark, *facts)),
        "month",
        "balance",
        "ytd_balance",
        "ytd_months",
    )
    assert balances == [(1, 6, 6, 1), (2, _, 6, 1), (3, -2, 4, 2)]


def test_growth_is_null_when_required_month_is_missing(spark):
    facts = [
        *(build_trade_fact(month, 10) for month in range(12)),
        build_trade_fact(12, 15),
        build_trade_fact(14, 5),
    ]
    latest_year_df = trade.compute_growth(current(spark, *facts)).filter("year = 2021")
    growth = pick(
        latest_year_df, "month", "month_growth_pct", "year_growth_pct", "rolling_value"
    )
    assert growth == [(1, 50, 50, 125), (3, _, -50, _)]


def test_gap_can_span_year_boundary_and_be_partially_fillable(spark):
    facts_df = trade_facts(
        spark,
        build_trade_fact(9, 1, restated=True),
        build_trade_fact(10, 1),
        build_trade_fact(12, 1, restated=True),
        build_trade_fact(13, _),
    )
    gaps = pick(
        trade.find_missing_months(facts_df), "year", "month", "gap_months", "fillable"
    )
    assert gaps == [(2020, 12, 2, False), (2021, 1, 2, True)]


def test_outlier_threshold_is_exclusive(spark):
    facts = [
        build_trade_fact(month, value, quantity=2)
        for month, value in enumerate(["0.5", 4, 4, 8, 60, 62])
    ]
    outliers_df = trade.find_unit_value_outliers(
        current(spark, *facts), factor=10, min_months=5
    )
    assert pick(outliers_df, "unit_value", "median_unit_value") == [(0.25, 3), (31, 3)]


def test_quantiles_preserve_decimal_precision(spark):
    value = Decimal("1234567890123456789012.000001")
    quantiles_df = trade.estimate_value_quantiles(
        trade_facts(spark, build_trade_fact(0, value)), {"p50": 0.5}
    )
    assert pick(quantiles_df, "figures", "p50") == [(1, value)]


def test_revision_model_recovers_exact_power_law(spark):
    facts = [build_trade_fact(n, n + 1) for n in range(10)] + [
        build_trade_fact(n, 3 * (n + 1) ** 2, restated=True) for n in range(10)
    ]
    facts += [
        build_trade_fact(n, 5, flow="import", restated=restated)
        for n in range(10)
        for restated in (False, True)
    ]
    (fit,) = fit_revisions(
        trade.compute_revisions(trade_facts(spark, *facts)), min_pairs=10
    ).collect()
    assert (fit.pairs, fit.slope, fit.factor, fit.rmse) == pytest.approx(
        (10, 2, 3, 0), abs=1e-7
    )


def test_q4_requires_exactly_one_value_for_year_and_each_other_quarter(spark):
    def build_year(sector: str, *values) -> list[tuple]:
        return [
            build_gdp_fact(2018, quarter, value, sector=sector)
            for quarter, value in zip((_, 1, 2, 3), values)
        ]

    facts = (
        build_year("a", 140, 30, 33, 36)
        + build_year("bb", 140, 30, _, 36)
        + build_year("ccc", 140, 30, 33, 36)
    )
    facts += [*facts, build_gdp_fact(2018, 2, 33, sector="CCC", edition=1)]
    q4_rows = pick(
        gdp.derive_fourth_quarters(build_input_df(spark, "gdp_facts", facts)),
        "sector_key",
        "status",
        "value",
    )
    assert q4_rows == [
        ("a", "ok", 41),
        ("bb", "incomplete", _),
        ("ccc", "ambiguous", _),
    ]


def test_reverting_to_earlier_value_creates_new_version(spark):
    facts = [
        build_gdp_fact(2020, 1, value, edition=n)
        for n, value in enumerate([5, 5, _, _, 5])
    ]
    history = pick(
        gdp.build_figure_history(build_input_df(spark, "gdp_facts", facts)),
        "version",
        "value",
        "valid_from",
        "valid_to",
    )
    assert history == [(1, 5, at(0), at(2)), (2, _, at(2), at(4)), (3, 5, at(4), _)]


def test_deflator_and_real_growth(spark):
    real_gdp_facts = [
        build_gdp_fact(year, 1, value, basis="constant")
        for year, value in ((2019, 80), (2020, 100), (2022, 0))
    ]
    growth_df = gdp.compute_real_growth(
        build_input_df(
            spark,
            "gdp_facts",
            [*real_gdp_facts, build_gdp_fact(2020, 1, 150), build_gdp_fact(2022, 1, 9)],
        )
    )
    assert pick(growth_df, "year", "deflator", "real_growth_pct") == [
        (2019, _, _),
        (2020, 150, 25),
        (2022, _, _),
    ]


def test_backfill_fills_only_missing_quarters_and_is_idempotent(spark):
    facts = [
        (
            month,
            1,
            2016,
            month,
            at(),
            0,
            vintage,
            2016,
            month // 3 - lag,
            "Vốn nhà nước",
            to_decimal(value),
        )
        for month, values in ((6, (_, 20)), (9, (26, 24)))
        for lag, (vintage, value) in enumerate(zip(("reported", "restated"), values))
    ]
    backfilled_df = investment.backfill_missing_quarters(
        build_input_df(spark, "investment_facts", facts * 2)
    )
    for df in (backfilled_df, investment.backfill_missing_quarters(backfilled_df)):
        assert pick(df, "quarter", "value") == [(1, 20), (2, _), (3, 26)]


def test_month_countdown_starts_at_first_title_month_and_ignores_later_ones(spark):
    rows = [(1, n, month) for n, month in enumerate([_, 2, 1, 11, 10])] + [(2, 0, _)]
    months_df = reports.count_down_months(
        spark.createDataFrame(rows, "archive_id int, report_no int, title_month int")
    )
    assert [report.report_month for report in sorted(months_df.collect())] == [
        _,
        2,
        1,
        12,
        11,
        _,
    ]
