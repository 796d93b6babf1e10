"""Extract the report tables from all workbooks."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions.text import word_keys
from sheetmill.layouts import catalog, stored
from sheetmill.layouts.datasets import GDP, INVESTMENT, TRADE, Dataset
from sheetmill.layouts.spec import Layout
from sheetmill.operators.extraction import LAYOUTS_PER_PASS, Extraction, extract
from sheetmill.operators.relational import alias_columns, union_all
from sheetmill.schemas import FIGURE_TYPE, REPORT_PERIOD, WORKBOOK_COLUMNS
from sheetmill.scratch import resolve_output_dir, staging
from sheetmill.sinks.table import Table, publish
from sheetmill.sources.inputs import read_input, read_sheets

# Normalized keywords that identify a forestry product: timber, firewood, bamboo, rattan and forest.
FOREST_WORDS = ("go", "cui", "tre", "nua", "may", "rung")

_LAYOUT_FIGURES = (
    "workbook_id bigint, archive_id bigint, report_year int, report_month int, "
    f"layout string, row_pos int, measure string, label string, value {FIGURE_TYPE}"
)


def gdp(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Write GDP by sector from every quarter-end workbook, using the layout for its period."""
    return _publish_dataset(
        read_sheets(spark, data_dir),
        GDP,
        GDP.layouts,
        f"{resolve_output_dir(spark, out_dir, 'sheets')}/gdp",
    )


def gdp_single_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarterly GDP by sector where current and constant prices share one sheet."""
    return _extract(spark, data_dir, GDP, catalog.GDP_SINGLE_SHEET).drop("unit")


def gdp_two_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract GDP for the current and previous quarters where each price basis has its own sheet."""
    return _extract(spark, data_dir, GDP, catalog.GDP_TWO_SHEET)


def gdp_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract GDP for the current and previous years from the December reports up to 2018."""
    return _extract(spark, data_dir, GDP, catalog.GDP_ANNUAL).drop("quarter", "unit")


def trade(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write monthly imports and exports by product from every workbook, in either layout."""
    return _publish_dataset(
        read_sheets(spark, data_dir),
        TRADE,
        TRADE.layouts,
        f"{resolve_output_dir(spark, out_dir, 'sheets')}/trade",
    )


def trade_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report month's imports and exports from workbooks since September 2018."""
    return _extract(spark, data_dir, TRADE, catalog.TRADE_ONE_MONTH)


def trade_two_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract imports and exports for the report month and the previous month from older workbooks."""
    return _extract(spark, data_dir, TRADE, catalog.TRADE_TWO_MONTH)


def investment_by_title(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write investment by type for the current and previous quarters, selecting the sheet by title."""
    path = f"{resolve_output_dir(spark, out_dir, 'sheets')}/investment"
    return _publish_dataset(
        read_sheets(spark, data_dir), INVESTMENT, catalog.INVESTMENT_BY_TITLE, path
    ).drop("layout")


def investment_by_sheet_name(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write investment by type, selecting the sheet by name and skipping its header."""
    path = f"{resolve_output_dir(spark, out_dir, 'sheets')}/investment_by_sheet_name"
    return _publish_dataset(
        read_sheets(spark, data_dir), INVESTMENT, catalog.INVESTMENT_BY_SHEET_NAME, path
    ).drop("layout")


def investment_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract investment by economic sector for the current and previous quarters."""
    facts = extract(read_sheets(spark, data_dir), catalog.INVESTMENT_BY_SECTOR)
    return facts.select(
        *WORKBOOK_COLUMNS,
        "row_pos",
        "vintage",
        "year",
        "quarter",
        F.col("label").alias("sector"),
        "value",
    )


def labour_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarterly unemployment rates, in percent, by age group: overall, urban and rural."""
    age_bounds = F.regexp_extract_all("label", F.lit("[0-9]{1,3}"), 0).cast(
        "array<int>"
    )
    output_cols = alias_columns(
        age_group=F.col("label"),
        age_from=F.get(age_bounds, 0),
        age_to=F.get(age_bounds, 1),
        area=F.col("series"),
        unemployment_rate=F.col("value"),
    )
    facts = extract(read_sheets(spark, data_dir), catalog.UNEMPLOYMENT)
    return facts.select(*WORKBOOK_COLUMNS, "row_pos", "year", "quarter", *output_cols)


def farming_subsector() -> Column:
    """Classify a fact from the farming layouts as 'crops', 'forestry' or 'livestock'."""
    return (
        F.when(F.col("item") == "crops", "crops")
        .when(
            F.arrays_overlap(word_keys("label"), F.lit(list(FOREST_WORDS))), "forestry"
        )
        .otherwise("livestock")
    )


def farm_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the area, yield and output of crops, and the output of livestock and forestry."""
    dimension_cols = alias_columns(
        branch=farming_subsector(), product=F.col("label"), measure=F.col("series")
    )
    facts = extract(read_sheets(spark, data_dir), catalog.FARMING)
    return facts.select(
        *WORKBOOK_COLUMNS,
        "row_pos",
        "vintage",
        "year",
        "quarter",
        *dimension_cols,
        "value",
    )


def load_user_layouts(spark: SparkSession, data_dir: str, out_dir: str) -> list[Layout]:
    """Return the valid layouts from the layouts table, and write invalid ones to ``out_dir`` as rejects."""
    layouts = read_input(spark, data_dir, "sheet_layouts")
    invalid_layouts = (
        stored.validate_layouts(layouts)
        .filter(F.isnotnull("problem"))
        .select("layout", "problem")
    )
    publish(invalid_layouts, f"{out_dir}/layout_rejects")
    return list(stored.collect_valid_layouts(layouts))


def extract_by_layout(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract and write the tables defined in the layouts table, logging invalid layouts as rejects."""
    out_dir = resolve_output_dir(spark, out_dir, "sheets")
    layouts = load_user_layouts(spark, data_dir, out_dir)
    fact_batches = [
        extract(read_sheets(spark, data_dir), layout_batch)
        for layout_batch in batched(layouts, LAYOUTS_PER_PASS)
    ]
    table = Table(
        spark,
        f"{out_dir}/layout_figures",
        StructType.fromDDL(_LAYOUT_FIGURES),
        ("layout", *REPORT_PERIOD),
    )
    with staging() as stage:
        figures = [
            facts.withColumnRenamed("series", "measure")
            for facts in (*map(stage, fact_batches[1:]), *fact_batches[:1])
        ]
        table.overwrite(union_all([table.read().limit(0), *figures]))
    return table.read()


def _extract(
    spark: SparkSession, data_dir: str, dataset: Dataset, layouts: Sequence[Layout]
) -> DataFrame:
    return dataset.from_facts(
        extract(read_sheets(spark, data_dir), layouts), WORKBOOK_COLUMNS
    ).drop("layout")


def _publish_dataset(
    sheet_rows: DataFrame, dataset: Dataset, layouts: Sequence[Layout], path: str
) -> DataFrame:
    """Write a dataset partitioned by report period, plus a rejects table of the workbooks missing it."""
    extraction = Extraction(sheet_rows, layouts)
    table = publish(
        dataset.from_facts(extraction.facts(), WORKBOOK_COLUMNS), path, REPORT_PERIOD
    )
    publish(extraction.missing_tables(dataset.to_facts(table)), f"{path}_rejects")
    return table
