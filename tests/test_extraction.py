"""Tests for each extraction layout, using hand-written sheets with known values."""

import pytest

from sheetmill.layouts import catalog
from sheetmill.layouts.datasets import GDP, TRADE
from sheetmill.operators import extraction, grid
from sheetmill.plans.sheets import checks, tables
from tests.support.builders import build_input_df, sheet_rows, write_inputs
from tests.support.spark import pick

_ = None
MAIN_PRODUCTS_MARKER_ROW = ["MẶT HÀNG CHỦ YẾU"]
CURRENT_PRICES_TITLE_ROW = ["1. Tổng sản phẩm trong nước theo giá hiện hành"]
CONSTANT_PRICES_TITLE_ROW = ["2. Tổng sản phẩm trong nước theo giá so sánh"]
SINGLE_MONTH_TRADE_ROWS = [
    ["TỔNG TRỊ GIÁ", _, _, 900],
    [_, "Khu vực trong nước", _, 300],
    MAIN_PRODUCTS_MARKER_ROW,
    [_, "Xăng dầu", 10, 50],
    [],
    [_, "Ô tô", _, 70],
    [_, "Trong đó: Nguyên chiếc(*)", 3, "40"],
    [_, "(*) Chiếc, triệu USD"],
]
INVESTMENT_ROWS = [
    ["Vốn đầu tư thực hiện toàn xã hội theo giá hiện hành"],
    [_, "Nghìn tỷ đồng"],
    [_, _, "Thực hiện", "Ước tính"],
    [_, _, "quý IV", "quý I"],
    ["TỔNG SỐ", _, 20, 60],
    [_, "Vốn nhà nước", 20, 24],
]


def run_extraction(spark, layouts, period, *sheets):
    return extraction.extract(
        build_input_df(spark, "sheet_rows", sheet_rows(period, *sheets) * 2), layouts
    )


def test_drops_footnote_and_renames_car_labels_for_imports_only(spark):
    facts_df = run_extraction(
        spark, TRADE.layouts, (2018, 9), ("XK-NK", SINGLE_MONTH_TRADE_ROWS)
    )
    assert pick(facts_df, "series", "row_pos", "label", "quantity", "value") == [
        ("export", 0, "Xăng dầu", 10, 50),
        ("export", 2, "Ô tô", _, 70),
        ("export", 3, "Trong đó: Nguyên chiếc(*)", 3, 40),
        ("export", 4, "(*) Chiếc, triệu USD", _, _),
        ("import", 0, "Xăng dầu", 10, 50),
        ("import", 2, "Ô tô và linh kiện", _, 70),
        ("import", 3, "Ô tô nguyên chiếc", 3, 40),
    ]


def test_selects_last_monthly_sheet_per_flow(spark):
    sheets = [
        (name, SINGLE_MONTH_TRADE_ROWS) for name in ("NK cũ", "NK", "NK quý", "Giá NK")
    ]
    assert set(
        pick(run_extraction(spark, TRADE.layouts, (2019, 2), *sheets), "sheet_idx")
    ) == {(1,)}


def test_legacy_january_report_restates_december(spark):
    facts_df = run_extraction(
        spark,
        TRADE.layouts,
        (2018, 1),
        ("XK", [MAIN_PRODUCTS_MARKER_ROW, [_, "Gạo", 4, 20, _, 5, 26]]),
    )
    expected = [(2017, 12, "restated", 4, 20), (2018, 1, "reported", 5, 26)]
    assert pick(facts_df, "year", "month", "vintage", "quantity", "value") == expected


@pytest.mark.parametrize(
    ("rows", "renamed"), [(30, []), (31, [(29, "Ô tô-nguyên chiếc")] * 2)]
)
def test_legacy_imports_rename_blank_row_29_only_if_it_exists(spark, rows, renamed):
    facts_df = run_extraction(
        spark,
        TRADE.layouts,
        (2018, 8),
        ("NK", [MAIN_PRODUCTS_MARKER_ROW, *[[]] * rows]),
    )
    assert pick(facts_df, "row_pos", "label") == renamed


def test_table_spanning_multiple_blocks_is_fully_extracted(spark):
    row_count = 2 * grid.ROWS_PER_BLOCK + 5
    facts_df = run_extraction(
        spark,
        TRADE.layouts,
        (2020, 1),
        (
            "NK",
            [
                MAIN_PRODUCTS_MARKER_ROW,
                *([_, "Gạo", _, i] for i in range(row_count + 1)),
            ],
        ),
    )
    assert pick(facts_df, "row_pos", "value") == [(i, i) for i in range(row_count)]


def test_extracts_single_sheet_gdp(spark):
    sheet = [["TỔNG SỐ", _, 100, _, _, 80], [_, "Nông nghiệp", 30, _, _, 25]]
    facts_df = run_extraction(spark, GDP.layouts, (2019, 3), ("1.Gdp", sheet))
    assert pick(facts_df, "series", "year", "quarter", "value") == [
        ("constant", 2019, 1, 25),
        ("current", 2019, 1, 30),
    ]


def test_two_sheet_gdp_uses_last_unit_for_current_prices(spark):
    table = [[*[_] * 7, "%"], [*[_] * 7, "Tỷ đồng"], [_, "Nông nghiệp", 31, 35]]
    facts_df = run_extraction(
        spark,
        GDP.layouts,
        (2019, 6),
        ("Bìa", [[]]),
        ("a", [CURRENT_PRICES_TITLE_ROW, *table]),
        ("b", [CONSTANT_PRICES_TITLE_ROW, *table]),
    )
    assert pick(facts_df, "series", "quarter", "vintage", "value", "unit") == [
        ("constant", 1, "restated", 31, _),
        ("constant", 2, "reported", 35, _),
        ("current", 1, "restated", 31, "Tỷ đồng"),
        ("current", 2, "reported", 35, "Tỷ đồng"),
    ]


def test_annual_gdp_does_not_forward_fill_group_labels(spark):
    table = [
        ["Tổng số và các ngành"],
        ["TỔNG SỐ", _, 400, 440],
        ["Dịch vụ", _, 280, 300],
    ]
    table += [[_, _, 1, 2], ["*", "Bán", 3, 4]]
    facts_df = run_extraction(
        spark,
        GDP.layouts,
        (2018, 12),
        ("a", [CURRENT_PRICES_TITLE_ROW, *table]),
        ("b", [CONSTANT_PRICES_TITLE_ROW]),
    )
    assert pick(facts_df, "row_pos", "label", "year", "quarter", "value") == [
        (0, "Dịch vụ", 2017, _, 280),
        (0, "Dịch vụ", 2018, _, 300),
        (2, "Bán", 2017, _, 3),
        (2, "Bán", 2018, _, 4),
    ]


def test_only_investment_by_sheet_name_skips_labels_above_header(spark):
    layouts = catalog.INVESTMENT_BY_TITLE + catalog.INVESTMENT_BY_SHEET_NAME
    facts_df = run_extraction(spark, layouts, (2016, 3), ("VĐTTXH", INVESTMENT_ROWS))
    assert pick(facts_df, "layout", "row_pos", "year", "quarter", "value") == [
        ("investment_by_sheet_name", 0, 2015, 4, 20),
        ("investment_by_sheet_name", 0, 2016, 1, 24),
        ("investment_by_title", 0, 2015, 4, _),
        ("investment_by_title", 0, 2016, 1, _),
        ("investment_by_title", 4, 2015, 4, 20),
        ("investment_by_title", 4, 2016, 1, 24),
    ]


def test_missing_table_reject_reason_is_first_failing_step(spark, tmp_path):
    sheets = [
        ("NK", [MAIN_PRODUCTS_MARKER_ROW, [_, "chú thích"]]),
        ("XK", [[_, "Gạo", 1, 2]]),
        ("a", [CURRENT_PRICES_TITLE_ROW, [_, "Bán", 1, 2]]),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        sheet_rows=sheet_rows((2019, 6), *sheets, ("b", INVESTMENT_ROWS)),
    )
    trade_rejects = [("export", "no_start"), ("import", "no_rows")]
    assert pick(checks.sheet_rejects(spark, input_dir), "item", "reason") == sorted(
        [("gdp", "no_sheet"), *trade_rejects]
    )

    for _rerun in range(2):
        assert tables.trade(spark, input_dir, out_dir=str(tmp_path)).collect() == []
    assert (
        pick(spark.read.parquet(f"{tmp_path}/trade_rejects"), "item", "reason")
        == trade_rejects
    )


def test_extracts_unemployment_before_and_after_layout_change(spark, tmp_path):
    title = ["Tỷ lệ thất nghiệp theo nhóm tuổi"]
    old_layout_rows = sheet_rows(
        (2018, 12),
        ("a", [title, ["TỔNG SỐ", 9, 9, 9], ["Từ 15-24 tuổi", 1, 2, 3], ["Ghi chú"]]),
    )
    new_layout_rows = sheet_rows(
        (2019, 3),
        ("a", [title, ["TỔNG SỐ", _, 9, 9, 9], [_, "Từ 55 tuổi", 4, 5, 6]]),
        workbook=2,
    )
    rates_df = tables.labour_market(
        spark, write_inputs(tmp_path, sheet_rows=old_layout_rows + new_layout_rows)
    )
    assert pick(rates_df, "unemployment_rate", "area", "age_from", "age_to") == [
        *((1, "overall", 15, 24), (2, "urban", 15, 24), (3, "rural", 15, 24)),
        *((4, "overall", 55, _), (5, "urban", 55, _), (6, "rural", 55, _)),
    ]


def test_classifies_farm_products_and_excludes_notes(spark, tmp_path):
    livestock_forestry_rows = [
        ["Sản lượng vật nuôi và rừng"],
        [_, "Thịt ngỗng", 1, 2],
        [_, "Gỗ tròn", 3, 4],
        [_, "Gỗ tính theo khối"],
    ]
    rows = sheet_rows(
        (2020, 6),
        ("a", livestock_forestry_rows),
        ("b", [["Năng suất cây trồng"], [_, "Lúa", 5, 6, 7]]),
    )
    facts_df = tables.farm_productivity(
        spark, write_inputs(tmp_path, sheet_rows=rows)
    ).filter("vintage = 'reported'")
    assert pick(facts_df, "value", "branch", "measure") == [
        *((2, "livestock", "output"), (4, "forestry", "output")),
        *((5, "crops", "area"), (6, "crops", "yield"), (7, "crops", "output")),
    ]


def test_stored_layouts_run_in_batches_and_invalid_layouts_are_logged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LAYOUTS_PER_PASS", 2)
    measure = {"name": "now", "col": 3}
    valid_layouts = [
        (f"copy {i}", 201501, _, ["vondautu"], True, "tongso", 0, 1, [measure])
        for i in range(3)
    ]
    invalid_layouts = [
        ("backwards", 201601, 201501, ["vondautu"], True, _, 0, 1, [measure]),
        ("no measure", 201501, _, ["vondautu"], True, _, 0, 1, []),
        (
            "outside",
            201501,
            _,
            ["vondautu"],
            True,
            _,
            0,
            1,
            [{"name": "now", "col": _}],
        ),
        ("twice", 201501, _, ["vondautu"], True, _, 0, 1, [measure, measure]),
    ]
    rows = sheet_rows((2016, 3), ("a", INVESTMENT_ROWS))
    input_dir = write_inputs(
        tmp_path / "in", sheet_rows=rows, sheet_layouts=valid_layouts + invalid_layouts
    )
    for _rerun in range(2):
        facts_df = tables.extract_by_layout(spark, input_dir, out_dir=str(tmp_path))
    assert pick(facts_df, "layout", "value") == [(f"copy {i}", 24) for i in range(3)]
    assert pick(spark.read.parquet(f"{tmp_path}/layout_rejects"), "layout") == [
        layout[:1] for layout in invalid_layouts
    ]
    assert (
        tmp_path / "layout_figures/layout=copy 2/report_year=2016/report_month=3"
    ).is_dir()
