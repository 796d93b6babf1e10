"""Quarterly GDP and investment time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.layouts.datasets import GDP
from sheetmill.operators import extraction, gdp, investment, trade
from sheetmill.plans.series.trade import trade_balance
from sheetmill.schemas import WORKBOOK_COLUMNS
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_input


def gdp_q4_residual(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Derive and write Q4 GDP where only the annual total was published, and log ambiguous cases as rejects."""
    path = f"{resolve_output_dir(spark, out_dir, 'series')}/gdp_fourth_quarters"
    fourth_quarters = publish(
        gdp.derive_fourth_quarters(read_input(spark, data_dir, "gdp_facts")),
        path,
        ["year"],
    )
    rejects = (
        fourth_quarters.filter(F.col("status") == "ambiguous")
        .withColumnRenamed("status", "reason")
        .drop("value")
    )
    publish(rejects, f"{path}_rejects")
    return fourth_quarters


def gdp_quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one quarterly GDP series per sector from the sheets, deriving fourth quarters where needed."""
    facts = extraction.extract(read_input(spark, data_dir, "sheet_rows"), GDP.layouts)
    return gdp.build_quarterly_series(
        stage(GDP.from_facts(facts, [*WORKBOOK_COLUMNS, "loaded_at"]))
    )


def gdp_figure_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each GDP figure with its validity interval, for point-in-time queries."""
    history = gdp.build_figure_history(read_input(spark, data_dir, "gdp_facts"))
    return publish(
        history, f"{resolve_output_dir(spark, out_dir, 'series')}/gdp_history", ["year"]
    )


def gdp_real_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's quarterly deflator and year-over-year real growth from current and constant prices."""
    return gdp.compute_real_growth(read_input(spark, data_dir, "gdp_facts"))


def investment_backfill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the investment series, backfilling each missing quarter from the following report."""
    facts = read_input(spark, data_dir, "investment_facts").drop(
        "report_year", "report_month", "loaded_at"
    )
    return publish(
        investment.backfill_missing_quarters(facts),
        f"{resolve_output_dir(spark, out_dir, 'series')}/investment_series",
        ["year"],
    )


def quarterly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trade by quarter and join it with quarterly investment for each archive."""
    investment_totals = investment.compute_quarterly_totals(
        read_input(spark, data_dir, "investment_facts")
    )
    trade_totals = trade.quarterly_totals(trade_balance(spark, data_dir))
    return trade_totals.join(
        investment_totals, list(investment.ARCHIVE_QUARTER_KEY), "full"
    )
