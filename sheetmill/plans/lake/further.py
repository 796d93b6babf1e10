"""Extend the silver store with additional workbook tables and derived figures for unreported quarters."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.layouts import catalog
from sheetmill.layouts.datasets import GDP, INVESTMENT
from sheetmill.layouts.spec import Layout
from sheetmill.operators import gdp, investment, objects
from sheetmill.operators.extraction import LAYOUTS_PER_PASS
from sheetmill.operators.file_extraction import extract_files
from sheetmill.operators.relational import alias_columns, union_all
from sheetmill.plans.lake.silver import extract_all
from sheetmill.plans.sheets.tables import farming_subsector, load_user_layouts
from sheetmill.schemas import FIGURE_TYPE, REPORT_PERIOD
from sheetmill.scratch import resolve_output_dir
from sheetmill.session import run_concurrently
from sheetmill.sinks.silver import (
    DAMAGED_SHEET_SCHEMA,
    REJECT_SCHEMA,
    SilverStore,
    file_table,
)
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_input

_BUILT_IN_LAYOUTS = (
    catalog.INVESTMENT_BY_SECTOR
    + catalog.INVESTMENT_BY_SHEET_NAME
    + catalog.UNEMPLOYMENT
    + catalog.FARMING
)
_FIGURE_SCHEMA = f"dataset string, series string, row_pos int, measure string, year int, quarter int, label string, value {FIGURE_TYPE}"
_QUARTER_COLUMNS = (
    "archive_id",
    "dataset",
    "series",
    "year",
    "quarter",
    "label",
    "path",
    "row_pos",
    "status",
    "value",
)


def extract_further_tables(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Decode every stored workbook once and write the additional investment, labour, farm and user-layout tables.

    Each table has one figure per row. The tables and their reject logs have distinct names, so they can
    share a directory with the output of the main silver job.
    """
    silver_dir = resolve_output_dir(spark, silver_dir, "silver")
    make_table = partial(file_table, spark, silver_dir)
    # Prefix user layouts because their names may collide with built-in ones.
    user_layouts = [
        replace(layout, item=f"layout {layout.name}")
        for layout in load_user_layouts(spark, data_dir, silver_dir)
    ]
    files = objects.load_files(read_input(spark, data_dir, "bronze_objects"))
    with extract_files(
        files, _BUILT_IN_LAYOUTS, *batched(user_layouts, LAYOUTS_PER_PASS)
    ) as result:
        datasets = [
            (make_table(name, _FIGURE_SCHEMA, REPORT_PERIOD), df)
            for name, df in _split_datasets(result.facts, user_layouts)
        ]
        reject_logs = [
            (make_table("further_rejects", REJECT_SCHEMA), result.rejects),
            (
                make_table("further_damaged_sheets", DAMAGED_SHEET_SCHEMA),
                result.damaged_sheets,
            ),
        ]
        run_concurrently(
            spark,
            *(partial(target.overwrite, df) for target, df in datasets + reject_logs),
        )
    return union_all(target.read() for target, _ in datasets)


def derive_quarters(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Load a silver store from the stored workbooks, then run ``complete_quarters`` on it."""
    silver_dir = resolve_output_dir(spark, silver_dir, "silver")
    extract_all(spark, data_dir, silver_dir=silver_dir)
    return complete_quarters(spark, silver_dir)


def complete_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fourth-quarter GDP and backfill missing investment quarters in the silver store at DATA_DIR.

    The source tables are not modified, and each file is treated as one workbook. Q4 is the annual total
    minus Q1 to Q3, and is written to a reject log if any of these was reported twice. An investment quarter
    with no report is backfilled from the next report, until a rerun finds a report for that quarter.
    """
    silver = SilverStore(spark, data_dir)
    gdp_facts = silver.written(GDP).withColumn("workbook_id", F.xxhash64("path"))
    backfilled = investment.backfill_missing_quarters(silver.written(INVESTMENT))

    gdp_q4 = publish(
        gdp.derive_fourth_quarters(gdp_facts),
        f"{data_dir}/gdp_fourth_quarters",
        ["year"],
    )
    publish(
        gdp_q4.filter(F.col("status") == "ambiguous").drop("value"),
        f"{data_dir}/gdp_fourth_quarter_rejects",
    )
    investment_series = publish(
        backfilled, f"{data_dir}/investment_completed", ["year"]
    )

    gdp_cols = alias_columns(
        dataset=F.lit("gdp"),
        series=F.col("price_basis"),
        quarter=F.lit(4),
        label=F.col("sector_key"),
    )
    status = F.when(F.col("vintage") == "reported", "reported").otherwise("filled")
    quarterly_dfs = [
        gdp_q4.select("*", *gdp_cols),
        INVESTMENT.to_facts(investment_series).withColumn("status", status),
    ]
    return union_all(quarterly_dfs).select(*_QUARTER_COLUMNS)


def _split_datasets(
    facts: DataFrame, user_layouts: list[Layout]
) -> list[tuple[str, DataFrame]]:
    """Split the facts into a (name, DataFrame) pair for each additional table."""

    def build_dataset(
        name: str, layouts: Sequence[Layout], **columns: Column
    ) -> tuple[str, DataFrame]:
        df = facts.filter(F.col("item").isin([layout.item for layout in layouts]))
        return name, df.withColumns(
            {"dataset": F.lit(name), "series": F.lit(name), **columns}
        )

    series = F.col("series")
    vintage = F.col("vintage")
    null_period_cols = dict.fromkeys(("year", "quarter"), F.lit(None).cast("int"))
    farm_measure = F.when(series == "yield", "crop_yield").when(
        vintage == "restated", "previous_output"
    )
    farm_cols = {
        "series": farming_subsector(),
        "measure": farm_measure.otherwise(series),
    }
    return [
        build_dataset(
            "investment_by_sector", catalog.INVESTMENT_BY_SECTOR, measure=vintage
        ),
        build_dataset(
            "investment_by_sheet_name",
            catalog.INVESTMENT_BY_SHEET_NAME,
            measure=vintage,
        ),
        build_dataset(
            "labour_market",
            catalog.UNEMPLOYMENT,
            measure=F.concat(series, F.lit("_rate")),
            **null_period_cols,
        ),
        build_dataset(
            "farm_productivity", catalog.FARMING, **farm_cols, **null_period_cols
        ),
        build_dataset(
            "extract_by_layout",
            user_layouts,
            series=F.col("layout"),
            measure=series,
            **null_period_cols,
        ),
    ]
