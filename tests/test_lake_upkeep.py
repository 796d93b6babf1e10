"""End-to-end tests with known values for additional tables, derived quarters, lake repairs and the star schema."""

from hashlib import sha256

import pytest

from sheetmill.layouts.datasets import INVESTMENT
from sheetmill.plans.lake import further, gold, repair, silver
from sheetmill.schemas import FILE_SCHEMA
from sheetmill.sinks.bronze import BronzeStore
from sheetmill.sinks.silver import SilverStore
from sheetmill.sinks.table import Table
from tests.support.builders import KEY_PREFIX, at, write_inputs, xlsx
from tests.support.reports import (
    build_annual_gdp_sheets,
    exports,
    investment,
    build_quarterly_gdp_sheet,
    build_export_fact,
)
from tests.support.spark import pick, stopped_at

_ = None
CUSTOM_LAYOUTS = [("crops", "caytrong"), ("stocks", "tonkho")]


def build_write_log_rows(files: dict[str, bytes]) -> list[tuple]:
    return [
        (put_id, 1, f"{KEY_PREFIX}/{name}", at(), content)
        for put_id, (name, content) in enumerate(files.items())
    ]


def test_extracts_five_further_tables_from_one_file_without_changing_main_tables(
    spark, tmp_path
):
    workbook = xlsx(
        (
            "a",
            [["Vốn đầu tư phân theo ngành"], [_, "Xây dựng", 1, 2], [_, "(*) Sơ bộ"]],
        ),
        ("VĐTTXH", [[_, _, _, "Ước"], [_, "Nhà nước", 3, _]]),
        ("b", [["Tỷ lệ thất nghiệp"], [_, "15-24", 4, 5, 6]]),
        ("c", [["Năng suất cây trồng"], [_, "Lúa", 7, 8, 9]]),
        (
            "d",
            [
                ["Sản lượng vật nuôi và rừng"],
                [_, "Thịt lợn", 10, 11],
                [_, "Gỗ", 12, 13],
            ],
        ),
        exports(Gạo=14),
    )
    layouts = [
        (name, 201501, _, [keyword], True, _, 0, 1, [{"name": "area", "col": 4}])
        for name, keyword in CUSTOM_LAYOUTS
    ]
    write_log = build_write_log_rows(
        {"2020/3/a.xlsx": workbook, "2020/3/b.xlsx": b"", "c.xlsx": workbook}
    )
    input_dir = write_inputs(
        tmp_path / "in", bronze_objects=write_log, sheet_layouts=layouts
    )
    silver_dir = str(tmp_path / "silver")
    main_df = silver.extract_all(spark, input_dir, silver_dir=silver_dir)
    further_df = further.extract_further_tables(spark, input_dir, silver_dir=silver_dir)

    assert pick(
        further_df, "dataset", "series", "measure", "year", "quarter", "label", "value"
    ) == [
        ("extract_by_layout", "crops", "area", _, _, "Lúa", 9),
        ("farm_productivity", "crops", "area", _, _, "Lúa", 7),
        ("farm_productivity", "crops", "crop_yield", _, _, "Lúa", 8),
        ("farm_productivity", "crops", "output", _, _, "Lúa", 9),
        ("farm_productivity", "forestry", "output", _, _, "Gỗ", 13),
        ("farm_productivity", "forestry", "previous_output", _, _, "Gỗ", 12),
        ("farm_productivity", "livestock", "output", _, _, "Thịt lợn", 11),
        ("farm_productivity", "livestock", "previous_output", _, _, "Thịt lợn", 10),
        (
            "investment_by_sector",
            "investment_by_sector",
            "reported",
            2020,
            1,
            "Xây dựng",
            2,
        ),
        (
            "investment_by_sector",
            "investment_by_sector",
            "restated",
            2019,
            4,
            "Xây dựng",
            1,
        ),
        (
            "investment_by_sheet_name",
            "investment_by_sheet_name",
            "reported",
            2020,
            1,
            "Nhà nước",
            _,
        ),
        (
            "investment_by_sheet_name",
            "investment_by_sheet_name",
            "restated",
            2019,
            4,
            "Nhà nước",
            3,
        ),
        ("labour_market", "labour_market", "overall_rate", _, _, "15-24", 4),
        ("labour_market", "labour_market", "rural_rate", _, _, "15-24", 6),
        ("labour_market", "labour_market", "urban_rate", _, _, "15-24", 5),
    ]
    rejects = pick(
        spark.read.parquet(f"{silver_dir}/further_rejects"), "item", "reason"
    )
    assert rejects == [
        ("file", "bad_path"),
        ("file", "empty"),
        ("layout stocks", "no_sheet"),
    ]
    assert pick(main_df, "value") == [(14,)]


def test_derived_quarters_update_when_new_and_duplicate_reports_arrive(spark, tmp_path):
    files = {
        f"2017/{3 * quarter}/a": xlsx(build_quarterly_gdp_sheet(10 * quarter, _))
        for quarter in (1, 2, 3)
    }
    files["2017/12/a"] = xlsx(
        *build_annual_gdp_sheets(100, 10), investment([_, "A", 5, 6])
    )
    silver_dir = str(tmp_path / "silver")
    columns = ("series", "quarter", "status", "value")

    input_dir = write_inputs(
        tmp_path / "first", bronze_objects=build_write_log_rows(files)
    )
    assert pick(
        further.derive_quarters(spark, input_dir, silver_dir=silver_dir), *columns
    ) == [
        ("constant", 4, "incomplete", _),
        ("current", 4, "ok", 40),
        ("investment", 3, "filled", 5),
        ("investment", 4, "reported", 6),
    ]
    assert pick(
        SilverStore(spark, silver_dir).with_editions(INVESTMENT), "workbook_id"
    ) == [(3,), (3,)]

    files["2017/9/b"] = xlsx(
        build_quarterly_gdp_sheet(30, 3), investment([_, "A", _, 7])
    )
    input_dir = write_inputs(
        tmp_path / "second", bronze_objects=build_write_log_rows(files)
    )
    silver.extract_incremental(
        spark, input_dir, silver_dir=silver_dir, first_run_before=None
    )
    assert pick(further.complete_quarters(spark, silver_dir), *columns) == [
        ("constant", 4, "ambiguous", _),
        ("current", 4, "ambiguous", _),
        ("investment", 2, "filled", _),
        ("investment", 3, "reported", 7),
        ("investment", 4, "reported", 6),
    ]
    assert spark.read.parquet(f"{silver_dir}/gdp_fourth_quarter_rejects").count() == 2


def test_complete_quarters_raises_when_silver_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        further.complete_quarters(spark, str(tmp_path))


def test_resumed_repair_applies_chained_moves_and_quarantines_conflicts_without_data_loss(
    spark, tmp_path
):
    def build_report(month: int, value: int) -> bytes:
        return xlsx(
            ("Bìa", [[f"Ước tháng {month}/2025"]]),
            exports(Gạo=value),
            build_quarterly_gdp_sheet(1, 1),
        )

    file_specs = [
        (2, "a", 1),
        (3, "a", 2),
        (4, "a", 3),
        (5, "b", 5),
        (6, "b", 5),
        (8, "c", 7),
        (9, "c", 7),
    ]
    objects = [
        (
            1,
            f"{KEY_PREFIX}/2025/{path_month}/{name}",
            2025,
            path_month,
            build_report(actual_month, path_month),
        )
        for path_month, name, actual_month in file_specs
    ]
    lake_dir = str(tmp_path)
    bronze = BronzeStore(spark, f"{tmp_path}/bronze")
    bronze.put(
        spark.createDataFrame(objects, f"{FILE_SCHEMA}, content binary").coalesce(1)
    )
    silver.extract_store(spark, bronze.folder, silver_dir=f"{lake_dir}/silver")

    with stopped_at(SilverStore, "replace"):
        repair.refile_lake(spark, lake_dir)
    result_df = repair.refile_lake(spark, lake_dir)
    expected = [
        ("moved", 1, 0, 1),
        ("moved", 2, 0, 1),
        ("moved", 3, 2, 1),
        ("kept", 5, 0, 1),
    ]
    expected += [("set_aside", _, 0, 0), ("set_aside", _, 0, 0), ("moved", 7, 0, 1)]
    assert pick(
        result_df,
        "old_path",
        "sha256",
        "action",
        "report_month",
        "gdp_rows",
        "trade_rows",
    ) == [
        (row[1], sha256(row[-1]).hexdigest(), *result)
        for row, result in zip(objects, expected)
    ]
    trade_rows = pick(
        spark.read.parquet(f"{lake_dir}/silver/trade"), "report_month", "value"
    )
    assert (
        trade_rows == [(1, 2), (2, 3), (3, 4), (5, 5), (7, 9)]
        and bronze.read().count() == 5
    )
    quarantined = pick(
        spark.read.parquet(f"{lake_dir}/bronze/quarantine"), "report_month", "content"
    )
    assert quarantined == [(6, build_report(5, 6)), (8, build_report(7, 8))]

    assert pick(repair.refile_lake(spark, lake_dir), "action") == [("kept",)] * 5
    assert spark.read.parquet(f"{lake_dir}/bronze/repairs/moves").count() == 6


def test_failed_gold_run_preserves_referential_integrity(spark, tmp_path):
    def read_gold_table(name: str):
        return spark.read.parquet(f"{tmp_path}/gold/{name}")

    facts = [
        build_export_fact(i, i, 1, 0, spelling, i)
        for i, spelling in enumerate(["GẠO", "Gạo", "Gạo"])
    ]
    first_input_dir = write_inputs(
        tmp_path / "first", trade_facts=facts, report_archives=[(1, "/", "Cục", "Bắc")]
    )
    indicators_df = gold.gold_indicators(
        spark, first_input_dir, gold_dir=f"{tmp_path}/gold"
    )
    assert pick(indicators_df, "value", "office", "label") == [
        (0, _, "Gạo"),
        (1, "Cục", "Gạo"),
        (2, _, "Gạo"),
    ]

    second_input_dir = write_inputs(
        tmp_path / "second", trade_facts=[build_export_fact(9, 9, 2, 0, "Chè", 9)]
    )
    with stopped_at(
        Table, "overwrite", when=lambda table, _: table.path.endswith("fact_indicators")
    ):
        gold.gold_indicators(spark, second_input_dir, gold_dir=f"{tmp_path}/gold")
    assert read_gold_table("fact_indicators").count() == 3
    for name, key in gold.DIMENSION_KEYS.items():
        gold.check_referential_integrity(
            read_gold_table("fact_indicators"), read_gold_table(name), key
        )
    with pytest.raises(ValueError, match="exactly one row"):
        gold.check_referential_integrity(
            read_gold_table("fact_indicators"),
            read_gold_table("dim_period").union(read_gold_table("dim_period")),
            "period_key",
        )
