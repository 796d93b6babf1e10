"""Job tests using small inputs and hand-calculated expected results."""

from decimal import Decimal

import pytest

from sheetmill.plans.crawl import discovery
from sheetmill.plans.lake import bronze
from sheetmill.plans.series import quarterly, trade
from sheetmill.plans.sheets import checks, explore, steps
from tests.support.builders import (
    KEY_PREFIX,
    REPORT_TITLE,
    build_article_page,
    at,
    build_listing_page,
    sheet_rows,
    write_inputs,
)
from tests.support.reports import (
    build_annual_gdp_sheets,
    exports,
    investment,
    build_quarterly_gdp_sheet,
    build_export_fact,
)
from tests.support.spark import pick

_ = None
BASE_URL = "https://stats.example/"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: pick(job(spark, write_inputs(tmp_path, **tables)), "*")


def archives(*areas):
    return [
        (archive_id, BASE_URL, None, area)
        for archive_id, area in enumerate(areas, start=1)
    ]


def page(archive_id: int, page_number: int, *posts, status=200):
    url = BASE_URL if page_number == 1 else f"{BASE_URL}?paged={page_number}"
    return (
        archive_id * 100 + page_number,
        archive_id,
        url,
        at(),
        status,
        build_listing_page(*posts),
    )


def report(month: int, link: str | None = None):
    return f"{REPORT_TITLE} tháng {month} năm 2025", link


def test_pairs_titles_and_links_by_position_even_when_misaligned(run):
    pages = [
        page(1, 1, ("A", "/a"), ("B", _), ("C", "/c")),
        page(1, 3, ("D", "/d-2024"), ("E", "/e")),
        page(1, 4, ("F", "/f"), ("Năm 2024", "/stop"), ("G", _)),
        page(1, 5, ("H", "/h")),
        page(2, 1, (_, "/spare"), ("I", "/i")),
    ]
    assert run(
        discovery.zip_titles_links, report_archives=archives(_, _), listing_pages=pages
    ) == [
        (1, 0, 1, "A", "/a"),
        (1, 1, 1, "B", "/c"),
        (1, 2, 1, "C", "/f"),
        (1, 3, 3, "D", "/stop"),
        (1, 4, 3, "E", _),
        (1, 5, 4, "F", _),
        (2, 0, 1, "I", "/spare"),
    ]


def test_crawl_resume_returns_pending_listings_articles_and_downloads(run):
    pages = [
        page(1, 1, report(3, "/a"), report(2, "/b")),
        page(1, 2, status=503),
        page(2, 1, ("2024", "/x")),
    ]
    articles = [
        (1, 1, "/a", at(), 200, build_article_page("/t3.xlsx")),
        (2, 1, "/b", at(), 404, ""),
    ]
    articles += [(3, 1, "/b", at(1), _, _)] * 2
    pending = run(
        discovery.crawl_resume,
        report_archives=archives(_, _, _),
        listing_pages=pages,
        article_pages=articles,
    )
    assert pending == [
        (1, "article", "/b", 2, _),
        (1, "download", "/t3.xlsx", 0, _),
        (1, "listing", f"{BASE_URL}?paged=2", 1, 503),
        (3, "listing", BASE_URL, 0, _),
    ]


def test_countdown_audit_distinguishes_missing_from_duplicate_reports(run):
    pages = [
        page(1, 1, report(9), ("Thông cáo", _), report(8), report(6), report(4)),
        page(2, 1, report(9), report(9)),
        page(3, 1, (f"{REPORT_TITLE} (sơ bộ)", _), report(9)),
    ]
    audit = run(
        discovery.countdown_audit,
        report_archives=archives(_, _, _),
        listing_pages=pages,
    )
    assert audit == [(1, 4, 0, 2, 3, 1), (2, 2, 0, 1, 1, 11), (3, 2, 1, 0, _, _)]


def test_duplicate_workbooks_reference_earliest_file_in_same_archive(run):
    files = [
        (1, "2025/1/first", 0, b"x"),
        (1, "2025/1/same", 1, b"x"),
        (1, "2025/2/other", 0, b"x"),
        (1, "undated", 2, b"x"),
        (1, "2025/1/overwritten", -5, b"x"),
        (1, "2025/1/overwritten", 5, b""),
        (1, "2025/1/empty", 0, b""),
        (2, "2025/1/first", -9, b"x"),
    ]
    objects = [
        (n, archive_id, f"{KEY_PREFIX}/{name}", at(offset), content)
        for n, (archive_id, name, offset, content) in enumerate(files)
    ]
    assert run(bronze.duplicate_workbooks, bronze_objects=objects) == [
        (1, f"{KEY_PREFIX}/{name}", f"{KEY_PREFIX}/2025/1/first", 4, same_period)
        for name, same_period in [
            ("2025/1/same", True),
            ("2025/2/other", False),
            ("undated", _),
        ]
    ]


def test_header_probe_reads_row_below_first_text_in_column_three(run):
    rows = sheet_rows(
        (2020, 1),
        ("Bìa", [[]]),
        ("VĐTTXH", [[], [_, _, _, "Ước"], [_, _, "Quý I"]]),
        ("TTXH", [[]]),
    )
    rows += sheet_rows(
        (2020, 3), ("ttxh", [[_, _, "quý", "Ước"], [_, _, 2020]]), workbook=2
    )
    rows += sheet_rows((2020, 3), ("ttxh", [[_, _, "quý", 5]]), workbook=3)
    assert run(checks.header_probe, sheet_rows=rows) == [
        (1, 1, 1, "Quý I", True),
        (2, 0, 0, _, False),
        (3, 0, _, _, _),
    ]


def test_reconciles_extracted_investment_with_published_total(run):
    rows = (
        sheet_rows(
            (2020, 3),
            investment(["TỔNG SỐ", _, 10.5, 20], [_, "A", 4, 12], [_, "B", 6, "-"]),
        )
        * 2
    )
    rows += sheet_rows((2020, 6), investment([_, "A", _, 1]), workbook=2)
    assert run(checks.total_reconciliation, sheet_rows=rows) == [
        (1, "reported", 12, 1, 20, -8, "mismatch"),
        (1, "restated", 10, 0, 10.5, -0.5, "ok"),
        (2, "reported", 1, 0, _, _, "unknown"),
        (2, "restated", _, 1, _, _, "unknown"),
    ]


def test_investment_method_compare_classifies_each_outcome(run):
    header_row = [_, _, _, "Ước"]
    data_row = [_, "A", 1, 2]
    sheets = [
        investment(header_row, data_row, data_row, name="TTXH"),
        investment([_, "Loại"], header_row, data_row, name="TTXH"),
        investment(header_row, data_row),
        ("TTXH", [header_row, data_row]),
        ("Bìa", [data_row]),
    ]
    rows = [
        row
        for n, sheet in enumerate(sheets)
        for row in sheet_rows((2020, 3), sheet, workbook=n)
    ]
    assert run(
        checks.investment_method_compare,
        sheet_rows=rows + sheet_rows((2020, 4), sheets[0], workbook=9),
    ) == [
        (0, 4, 4, 4, "same"),
        (1, 4, 2, 2, "different"),
        (2, 2, 0, 0, "title_only"),
        (3, 0, 2, 0, "name_only"),
        (4, 0, 0, 0, "neither"),
    ]


def test_edition_diff_detects_value_changes_and_ignores_order_and_case(run):
    rows = sheet_rows((2020, 1), exports(Gạo=1, Chè=2, Điều=3), workbook=7)
    rows += sheet_rows((2020, 1), exports(Tiêu=4, CHÈ=2, Gạo=5), workbook=3, loaded=1)
    assert run(
        checks.edition_diff,
        sheet_rows=rows + sheet_rows((2020, 2), exports(Gạo=9), workbook=8),
    ) == [
        (3, "export", "dieu", 7, "removed", _, _, 3, _),
        (3, "export", "gao", 7, "changed", _, _, 1, 5),
        (3, "export", "tieu", 7, "added", _, _, _, 4),
    ]


def test_layout_drift_compares_latest_editions_three_months_apart(run):
    workbooks = [
        ((2019, 12), "1.GDP", "Giá"),
        ((2020, 3), "Nháp"),
        ((2020, 3), "2. gdp", "Du lịch"),
        ((2020, 4), "Khác"),
    ]
    rows = [
        row
        for n, (period, *sheet_names) in enumerate(workbooks)
        for row in sheet_rows(
            period, *((name, [[]]) for name in sheet_names), workbook=n
        )
    ]
    drift = run(checks.layout_drift, sheet_rows=rows)
    assert drift == [(1, 2020, 3, "dulich", "added"), (1, 2020, 3, "gia", "removed")]


def test_column_profile_counts_each_cell_once(run):
    rows = sheet_rows((2020, 1), ("1.XK", [["Tên😀", "12"], [], [_, 3]])) * 2
    rows += sheet_rows((2020, 2), ("xk", [[_, True], [_, 4]]), workbook=2)
    profile = run(explore.column_profile, sheet_rows=rows)
    assert profile == [
        (2020, "xk", 0, 1, 1, 0, 0, _, 4),
        (2020, "xk", 1, 2, 1, 2, 1, 1, 2),
    ]


def test_top_products_breaks_ties_by_key_and_computes_share_of_overall_total(run):
    product_values = {
        "a": 10,
        "b": 30,
        "c": 10,
        "d": 20,
        "e": 5,
        "f": 5,
        "g": _,
        "Ô tô nguyên chiếc": 99,
    }
    facts = [
        build_export_fact(1, 1, 1, n, *item)
        for n, item in enumerate(product_values.items())
    ] + [build_export_fact(2, 1, 2, 0, "d", 20)]
    assert [row[3:] for row in run(trade.top_products, trade_facts=facts)] == [
        (1, "d", 40, 2, 0.4),
        (2, "b", 30, 1, 0.3),
        (3, "a", 10, 1, 0.1),
        (4, "c", 10, 1, 0.1),
        (5, "e", 5, 1, 0.05),
    ]


def test_rollup_levels_sum_to_same_total(run):
    facts = [
        build_export_fact(1, 1, 1, 0, "a", 1),
        build_export_fact(1, 1, 1, 1, "b", 2),
    ]
    facts += [
        build_export_fact(2, 2, 1, 0, "a", 4),
        build_export_fact(3, 9, 1, 0, "a", 8),
    ]
    rollup = run(
        trade.trade_rollup, trade_facts=facts, report_archives=archives("Bắc", "Bắc")
    )
    assert [(level, *rest) for level, _, _, *rest in rollup] == [
        ("all", _, _, 15, 3),
        ("area", "Bắc", _, 7, 2),
        ("area", "unknown", _, 8, 1),
        ("area_product", "Bắc", "a", 5, 2),
        ("area_product", "Bắc", "b", 2, 1),
        ("area_product", "unknown", "a", 8, 1),
        ("product", _, "a", 13, 3),
        ("product", _, "b", 2, 1),
    ]


def test_derives_q4_gdp_from_annual_total_using_latest_editions(run):
    workbooks = [
        (3, [build_quarterly_gdp_sheet(99, 99)]),
        (3, [build_quarterly_gdp_sheet(10, 1)]),
        (6, [build_quarterly_gdp_sheet(20, _)]),
    ]
    workbooks += [
        (9, [build_quarterly_gdp_sheet(30, 3)]),
        (12, build_annual_gdp_sheets(100, 10)),
    ]
    rows = [
        row
        for n, (month, sheets) in enumerate(workbooks)
        for row in sheet_rows((2017, month), *sheets, workbook=n)
    ]
    series = run(quarterly.gdp_quarterly_series, sheet_rows=rows)
    assert [row[-1] for row in series] == [1, _, 3, _, 10, 20, 30, 40]
    assert series[-1] == (1, "current", "dichvu", 2017, 4, "residual", 40)


def test_quarterly_panel_requires_three_trade_months_and_backfills_investment_from_next_report(
    run,
):
    trade_facts = [
        build_export_fact(month, 1, month, 0, "a", month) for month in range(1, 6)
    ]
    investment_facts = [
        (
            workbook_id,
            1,
            2020,
            6,
            at(workbook_id),
            row_pos,
            vintage,
            2020,
            quarter,
            "A",
            Decimal(workbook_id * quarter),
        )
        for workbook_id in (1, 5)
        for row_pos in (0, 1)
        for vintage, quarter in (("restated", 1), ("reported", 2))
    ]
    panel = run(
        quarterly.quarterly_panel,
        trade_facts=trade_facts,
        investment_facts=investment_facts * 2,
    )
    assert panel == [(1, 2020, 1, 6, _, 10, True), (1, 2020, 2, _, _, 20, False)]


def test_renumber_rows_keeps_all_cells_below_custom_marker(spark, tmp_path):
    rows = sheet_rows((2020, 1), ("S", [["x"], ["Cả nước:"], [], [_, "a", 1, 2]]))
    renumbered_df = steps.renumber_rows(
        spark,
        write_inputs(tmp_path, sheet_rows=rows * 2),
        marker="nuoc",
        match="contains",
    )
    assert pick(renumbered_df, "row_pos", "row_idx", "cells.num") == [
        (0, 2, []),
        (1, 3, [_, _, 1, 2]),
    ]
