"""Tests for the models, using held-out data and synthetic series with a known generating function."""

import math
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from sheetmill.layouts import stored
from sheetmill.models.forecast import forecast_latest
from sheetmill.models.layout_proposals import propose_layouts
from sheetmill.operators import extraction
from sheetmill.plans.series import trade
from sheetmill.plans.sheets import checks, explore
from sheetmill.sources.inputs import read_input, read_sheets
from tests.support.builders import build_input_df, sheet_rows, write_inputs
from tests.support.oracle import Oracle, assert_matches_relation
from tests.support.reports import build_annual_gdp_sheets, exports
from tests.support.spark import pick

_ = None


def test_forecast_beats_naive_baseline_on_held_out_months(spark, sample_dir):
    forecasts_df = trade.trade_forecast(spark, sample_dir)
    assert_matches_relation(
        forecasts_df.drop("forecast"), Oracle(sample_dir).result("held_out_months")
    )
    rows = forecasts_df.collect()

    def median_relative_error(prediction_col: str) -> float:
        return median(
            abs(float(row[prediction_col]) / float(row.actual) - 1) for row in rows
        )

    assert median_relative_error("forecast") < 0.8 * median_relative_error("naive")


def test_forecast_handles_gaps_and_outliers_without_target_leakage(spark):
    def true_value(month: int) -> float:
        return 100 * math.exp(0.01 * month + 0.3 * math.sin(math.tau * month / 12))

    history = {
        month: true_value(month) * (1000 if month in (20, 38) else 1)
        for month in range(39)
        if month % 7
    }
    series = {
        "a": history | {39: 1},
        "b": history | {39: 1e9},
        "far": history | {30_000: 1},
    }
    series["split"] = {month: 1e9 if month % 2 else 1e-3 for month in range(25)}
    rows = [
        (1, "export", key, 2020 + month // 12, month % 12 + 1, Decimal(f"{value:.6f}"))
        for key in series
        for month, value in series[key].items()
    ]
    schema = "archive_id bigint, flow string, product_key string, year int, month int, value decimal(28,6)"
    forecasts = dict(
        pick(
            forecast_latest(spark.createDataFrame(rows, schema), 25),
            "product_key",
            "forecast",
        )
    )
    assert forecasts["a"] == pytest.approx(forecasts["b"])
    assert forecasts["a"] == pytest.approx(true_value(39), rel=0.02)
    assert all(0 < forecasts[key] < math.inf for key in series)


def test_topic_model_classifies_held_out_sheets_and_reports_accuracy(
    spark, sample_dir, tmp_path
):
    predictions = explore.sheet_topic_model(
        spark, sample_dir, out_dir=str(tmp_path)
    ).collect()
    labels = {
        row[:2]: row.topic
        for row in read_input(spark, sample_dir, "sheet_topics").collect()
    }
    sheet_keys = (
        read_input(spark, sample_dir, "sheet_rows")
        .select("workbook_id", "sheet_idx")
        .distinct()
        .collect()
    )
    assert sorted(row[:2] for row in predictions) == sorted(sheet_keys)
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert {row[:2] for row in predictions if row.split == "test"} == {
        key for key in labels if key[0] % 5 == 0
    }

    accuracy = mean(
        row.topic == labels[row[:2]] for row in predictions if row.split == "test"
    )
    assert accuracy > 0.9
    reported_accuracy = dict(
        pick(spark.read.parquet(f"{tmp_path}/topic_accuracy"), "split", "accuracy")
    )
    assert reported_accuracy["test"] == pytest.approx(accuracy)


def test_suggests_generically_named_sheet_for_unmatched_table(spark, tmp_path):
    export_rows = [["Hàng xuất khẩu"], ["Mặt hàng chủ yếu"], [_, "Gạo", 1, 2]]
    price_rows = [["Biến động giá"]]
    rows = sheet_rows((2020, 1), ("XK", export_rows), ("CPI", price_rows))
    rows += (
        sheet_rows(
            (2020, 2), ("Sheet1", price_rows), ("Sheet2", export_rows), workbook=2
        )
        * 2
    )
    input_dir = write_inputs(
        tmp_path, sheet_rows=rows, sheet_topics=[(1, 0, "exports"), (1, 1, "prices")]
    )
    assert pick(
        checks.suggested_sheets(spark, input_dir), "workbook_id", "item", "sheet_idx"
    ) == [(2, "export", 1)]


def test_suggestions_skip_sheets_matched_or_excluded_by_rules(spark, tmp_path):
    (nominal_gdp, real_gdp), (_, export_rows) = build_annual_gdp_sheets(1, 2), exports(
        Gạo=1
    )
    misspelt_sheet = (
        "",
        [
            ["Tổng sản phẩm trong nước, giá so sánh"],
            ["Tổng số"],
            [None, "Dịch vụ", 0, 2],
        ],
    )
    rows = sheet_rows((2020, 6), nominal_gdp, real_gdp, ("XK", export_rows))
    rows += sheet_rows((2020, 6), nominal_gdp, ("XK quý", export_rows), workbook=2)
    rows += sheet_rows((2020, 6), misspelt_sheet, nominal_gdp, workbook=3)
    input_dir = write_inputs(
        tmp_path,
        sheet_rows=rows,
        sheet_topics=[(1, 0, "gdp"), (1, 1, "gdp"), (1, 2, "exports")],
    )
    assert pick(
        checks.suggested_sheets(spark, input_dir), "workbook_id", "series", "sheet_idx"
    ) == [(3, "constant", 0)]


def test_topic_model_predicts_only_training_labels_even_for_empty_sheet(
    spark, tmp_path
):
    sheets = [("XK", [["Hàng xuất khẩu"]]), ("CPI", [["Biến động giá"]]), ("", [[]])]
    rows = [
        row
        for workbook_id in (1, 5)
        for row in sheet_rows((2020, 1), *sheets, workbook=workbook_id)
    ]
    labels = [(1, 0, "exports"), (1, 1, "prices"), (5, 0, "gdp"), (7, 0, "labour")]
    predictions_df = explore.sheet_topic_model(
        spark, write_inputs(tmp_path, sheet_rows=rows, sheet_topics=labels)
    )
    held_out = pick(
        predictions_df.filter("workbook_id = 5"), "sheet_idx", "split", "topic"
    )
    assert held_out[:2] == [(0, "test", "exports"), (1, "unlabelled", "prices")]
    assert held_out[2][2] in ("exports", "prices")


def test_proposed_layout_extracts_its_source_table(spark):
    def build_fishery_sheet(quarter: str) -> list[list]:
        header_rows = [
            [f"Sản lượng thủy sản quý {quarter} năm 2020"],
            [_, _, "Lượng", _, "Trị giá"],
            ["TỔNG SỐ", _, 9, _, 9],
        ]
        return [
            *header_rows,
            [_, "Cá", 1, _, 2],
            [_, "Tôm", _, _, 3],
            [_, "(*) Số sơ bộ"],
        ]

    rows = sheet_rows(
        (2020, 3),
        ("a", build_fishery_sheet("I")),
        ("Bìa", [["Không có số"]]),
        ("b", [[]]),
    )
    rows += sheet_rows((2020, 9), ("c", build_fishery_sheet("III")), workbook=2)
    sheets_df = build_input_df(spark, "sheet_rows", rows * 2)
    proposals_df = propose_layouts(sheets_df, min_sheets=1)
    layout_specs = pick(
        proposals_df,
        "title_keys",
        "start_marker",
        "start_row",
        "footer_rows",
        "label_col",
        "sheets",
    )
    assert layout_specs == [(["sanluongthuysan"], "tongso", 3, 1, 1, 2)]

    facts_df = extraction.extract(
        sheets_df, list(stored.collect_valid_layouts(proposals_df))
    )
    expected = [
        ("Cá", "luong_2", 1),
        ("Cá", "trigia_4", 2),
        ("Tôm", "luong_2", _),
        ("Tôm", "trigia_4", 3),
    ]
    assert pick(facts_df, "workbook_id", "label", "series", "value") == [
        (n, *row) for n in (1, 2) for row in expected
    ]


def test_untitled_and_outvoted_layouts_are_invalid_and_only_stale_ones_have_last_period(
    spark,
):
    wide = [["Sản lượng"], [_, "Cá", 1, 2]]
    narrow = [["Sản lượng"], [_, "Cá", 1]]
    untitled = [[_, "Cá", 1]]
    workbooks = [
        ((2018, 1), wide),
        ((2018, 2), narrow),
        *(((2020, month), wide) for month in range(1, 9)),
    ]
    workbooks += [((2020, 9), narrow), ((2017, 1), untitled)]
    rows = [
        row
        for n, (period, sheet) in enumerate(workbooks)
        for row in sheet_rows(period, ("", sheet), workbook=n)
    ]
    proposals_df = propose_layouts(
        build_input_df(spark, "sheet_rows", rows), min_sheets=1
    )
    assert pick(proposals_df, "status", "last_period", "own_picks", "other_picks") == [
        ("outvoted", _, 2, 8),
        ("untitled", 201701, 0, 0),
        ("usable", _, 9, 2),
    ]
    assert len(list(stored.collect_valid_layouts(proposals_df))) == 1


def test_proposals_recover_user_defined_layouts_and_report_correct_match_counts(
    spark, sample_dir
):
    proposals_df = explore.layout_discovery(spark, sample_dir)
    proposals = (
        stored.validate_layouts(proposals_df)
        .withColumn("cols", F.col("measures.col"))
        .collect()
    )
    assert len({proposal.layout for proposal in proposals}) == len(proposals)
    assert all(
        (proposal.problem is None) == (proposal.status == "usable")
        for proposal in proposals
    )
    usable = {
        proposal.layout: proposal for proposal in proposals if proposal.problem is None
    }
    for user_layout in read_input(spark, sample_dir, "sheet_layouts").collect():
        assert any(
            all(key in proposal.title_keys[0] for key in user_layout.title_keys)
            and proposal.label_col == user_layout.label_col
            and {measure.col for measure in user_layout.measures} <= set(proposal.cols)
            for proposal in usable.values()
        ), user_layout.layout

    layouts = list(stored.collect_valid_layouts(proposals_df))
    matched_df = extraction.Extraction(
        read_sheets(spark, sample_dir), layouts
    ).tables.filter(F.isnotnull("sheet_idx"))
    match_counts = {
        layouts[n].name: count
        for n, count in matched_df.groupBy("table").count().collect()
    }
    assert match_counts == {
        name: proposal.own_picks + proposal.other_picks
        for name, proposal in usable.items()
    }
