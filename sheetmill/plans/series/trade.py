"""Build and analyze monthly trade time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.models.forecast import forecast_latest
from sheetmill.models.revisions import fit_revisions
from sheetmill.operators import spelling, trade
from sheetmill.operators.relational import with_text_key
from sheetmill.scratch import resolve_output_dir
from sheetmill.sinks.csv_export import export_csv
from sheetmill.sources.inputs import read_input

PLAUSIBILITY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def trade_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping reports and corrections to one current figure per product and month."""
    return trade.get_current_figures(read_input(spark, data_dir, "trade_facts"))


def trade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each month's initial estimate was revised by the next report."""
    return trade.compute_revisions(read_input(spark, data_dir, "trade_facts"))


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archive's monthly exports, imports, trade balance and year-to-date balance."""
    return trade.balance(trade_current(spark, data_dir))


def trade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's month-over-month and year-over-year growth, and its rolling 12-month value."""
    return trade.compute_growth(trade_current(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, *, places: int = 5) -> DataFrame:
    """Rank the top export and import products per archive and year, with their shares."""
    return trade.rank_top_products(trade_current(spark, data_dir), places)


def trade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly trade across all archives by area and product, with subtotals."""
    return trade.roll_up_yearly_totals(
        trade_current(spark, data_dir), read_input(spark, data_dir, "report_archives")
    )


def trade_wide_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Pivot trade values to one column per month and export them as CSV, partitioned by year."""
    pivoted = trade.pivot_by_month(trade_current(spark, data_dir))
    return export_csv(
        pivoted,
        f"{resolve_output_dir(spark, out_dir, 'export')}/trade_by_month",
        "year",
    )


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each archive's trade series and flag those that a later report covers."""
    return trade.find_missing_months(read_input(spark, data_dir, "trade_facts"))


def unit_value_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 10.0, min_months: int = 5
) -> DataFrame:
    """Flag figures whose unit value is an outlier for the product, for example due to a wrong unit of measure."""
    return trade.find_unit_value_outliers(
        trade_current(spark, data_dir), factor, min_months
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reported values per flow and year, to set plausibility thresholds."""
    return trade.estimate_value_quantiles(
        read_input(spark, data_dir, "trade_facts"), PLAUSIBILITY_QUANTILES
    )


def label_clusters(
    spark: SparkSession, data_dir: str, *, min_letters: int = 7
) -> DataFrame:
    """Cluster misspelled product labels across all reports and assign each cluster a canonical spelling."""
    facts = read_input(spark, data_dir, "trade_facts").select(
        "workbook_id", "flow", "row_pos", "vintage", "product"
    )
    label_counts = with_text_key(facts.distinct().groupBy("product").count(), "product")
    key_counts = label_counts.groupBy("product_key").agg(F.sum("count").alias("facts"))
    return spelling.cluster_keys(key_counts, "product_key", "facts", min_letters)


def trade_forecast(
    spark: SparkSession, data_dir: str, *, min_months: int = 25
) -> DataFrame:
    """Forecast each product's latest monthly value from its history, to sanity-check new figures."""
    return forecast_latest(trade_current(spark, data_dir), min_months)


def revision_model(
    spark: SparkSession, data_dir: str, *, min_pairs: int = 10
) -> DataFrame:
    """Fit a per-product model of restated values against initial estimates, to correct future estimates."""
    return fit_revisions(trade_revisions(spark, data_dir), min_pairs)
