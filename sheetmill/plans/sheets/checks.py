"""Validate workbooks against their layouts, their reported totals and earlier workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.cells import parse_localized_number
from sheetmill.layouts.datasets import SILVER_LAYOUTS, TRADE
from sheetmill.models.suggestions import suggest_sheets
from sheetmill.operators import editions, investment
from sheetmill.operators.extraction import Extraction
from sheetmill.plans.sheets.explore import sheet_topic_model
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_input, read_sheets

# Maps manually labelled topics to table names where the two differ.
TOPIC_TO_ITEM = {"imports": "import", "exports": "export"}


def sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that are expected for each workbook's period but cannot be extracted."""
    return (
        Extraction(read_sheets(spark, data_dir), SILVER_LAYOUTS)
        .missing_tables()
        .drop("detail")
    )


def suggested_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the topic model to suggest a candidate for each required sheet that no rule matches."""
    topics = (
        sheet_topic_model(spark, data_dir)
        .replace(TOPIC_TO_ITEM, subset=["topic"])
        .drop("split")
    )
    return suggest_sheets(
        read_sheets(spark, data_dir),
        SILVER_LAYOUTS,
        topics.withColumnRenamed("topic", "item"),
    )


def unparsed_measures(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Log the non-blank trade figures that cannot be parsed as numbers, with their source cells."""
    return publish(
        _get_unparsed_trade_cells(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir, 'sheets')}/measure_rejects",
    )


def recovered_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trade figures that failed to parse only because of a decimal comma or a footnote marker."""
    cells = _get_unparsed_trade_cells(spark, data_dir).withColumn(
        "value", parse_localized_number(F.col("cell_text"))
    )
    return cells.filter(F.isnotnull("value")).drop("kind")


def header_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the first measure column of each investment sheet has a quarter header."""
    return investment.check_quarter_headers(read_sheets(spark, data_dir))


def total_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.5
) -> DataFrame:
    """Reconcile the extracted investment figures with the total reported on the same sheet."""
    return investment.reconcile_totals(read_sheets(spark, data_dir), tolerance)


def investment_method_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per workbook, the investment rows found by title with those found by sheet name."""
    return investment.compare_sheet_selection_methods(read_sheets(spark, data_dir))


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which trade figures changed when a workbook was reissued for the same period."""
    reissues = stage(editions.find_reissues(read_input(spark, data_dir, "sheet_rows")))
    workbook_ids = reissues.select(
        F.explode(F.array("workbook_id", "previous_workbook_id")).alias("workbook_id")
    )
    facts = Extraction(
        read_sheets(spark, data_dir), TRADE.layouts, only=workbook_ids
    ).facts()
    return editions.diff_trade_figures(
        TRADE.from_facts(facts, ["workbook_id"]), reissues
    )


def layout_drift(
    spark: SparkSession, data_dir: str, *, months_apart: int = 3
) -> DataFrame:
    """Detect sheets added to or removed from an archive's reports, a sign of layout drift."""
    return editions.detect_sheet_drift(
        read_input(spark, data_dir, "sheet_rows"), months_apart
    )


def _get_unparsed_trade_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = Extraction(read_sheets(spark, data_dir), TRADE.layouts).unreadable_figures()
    return cells.withColumnRenamed("series", "flow")
