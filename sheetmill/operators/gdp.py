"""Build quarterly series, revision history and growth rates from published GDP figures."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sheetmill.functions.numbers import growth_pct, safe_ratio
from sheetmill.layouts.catalog import PRICE_BASES
from sheetmill.operators import history
from sheetmill.operators.relational import (
    alias_columns,
    filter_to_latest_workbook,
    with_text_key,
)
from sheetmill.schemas import (
    EDITION_ORDER,
    FIGURE_TYPE,
    PRECEDENCE_ORDER,
    REPORT_PERIOD,
)

SECTOR_YEAR_KEY = ("archive_id", "price_basis", "sector_key", "year")
GDP_FIGURE_KEY = (*SECTOR_YEAR_KEY, "quarter")


def derive_fourth_quarters(facts: DataFrame) -> DataFrame:
    """Derive Q4 for each annual figure by subtracting the first three quarters.

    ``status`` is 'ambiguous' if any of the four inputs was published more than once, since the correct
    one cannot be determined, 'incomplete' if any is missing, and 'ok' otherwise.
    """
    is_ambiguous = F.bool_or(F.col("rivalled") & ~F.col("quarter").eqNullSafe(4)).over(
        _sector_year_window()
    )
    status = (
        F.when(is_ambiguous, "ambiguous")
        .when(_q4_residual().isNull(), "incomplete")
        .otherwise("ok")
    )
    return (
        _deduplicate_figures(facts.filter(F.col("vintage") == "reported"))
        .withColumns({"status": status, "value": F.when(~is_ambiguous, _q4_residual())})
        .filter(F.isnull("quarter"))
        .select("archive_id", "year", "price_basis", "sector_key", "status", "value")
    )


def build_quarterly_series(facts: DataFrame) -> DataFrame:
    """Build one series per sector from the latest edition of each report, deriving Q4 from annual figures.

    Labels that appear more than once in a table are excluded because their rows are ambiguous.
    """
    reported = facts.filter(F.col("vintage") == "reported")
    latest = filter_to_latest_workbook(
        reported, ["archive_id", *REPORT_PERIOD], EDITION_ORDER
    )
    is_annual = F.isnull("quarter")
    output_cols = alias_columns(
        quarter=F.coalesce("quarter", F.lit(4)),
        source=F.when(is_annual, "residual").otherwise("reported"),
        value=F.when(is_annual, _q4_residual()).otherwise(F.col("value")),
    )
    return (
        _deduplicate_figures(latest)
        .filter(~F.col("rivalled"))
        .select(*SECTOR_YEAR_KEY, *output_cols)
    )


def build_figure_history(facts: DataFrame) -> DataFrame:
    """Build each figure's version history with validity intervals. Quarter 0 denotes the annual figure."""
    row_priority = F.col("row_pos") + F.when(
        F.col("vintage") == "reported", 0.0
    ).otherwise(0.5)
    observations = (
        with_text_key(facts, "sector")
        .withColumn("quarter", F.coalesce("quarter", F.lit(0)))
        .groupBy(*GDP_FIGURE_KEY, *EDITION_ORDER)
        .agg(F.min_by("value", row_priority).alias("value"))
    )
    return history.versions(observations, GDP_FIGURE_KEY)


def compute_real_growth(facts: DataFrame) -> DataFrame:
    """Return each sector's quarterly values at both price bases, with the deflator and year-over-year real growth."""
    sector_quarter_key = ["archive_id", "sector_key", "quarter"]
    precedence = F.struct(*PRECEDENCE_ORDER, (-F.col("row_pos")).alias("height"))
    constant_value = F.col("constant_value")
    prior_year_value = F.max(constant_value).over(
        Window.partitionBy(*sector_quarter_key).orderBy("year").rangeBetween(-1, -1)
    )

    def value_for_basis(basis: str) -> Column:
        return F.max_by(
            "value", F.when(F.col("price_basis") == basis, precedence)
        ).alias(f"{basis}_value")

    return (
        with_text_key(facts.filter(F.isnotnull("quarter")), "sector")
        .groupBy("archive_id", "sector_key", "year", "quarter")
        .agg(*map(value_for_basis, PRICE_BASES))
        .withColumn(
            "deflator", 100 * safe_ratio(F.col("current_value"), constant_value)
        )
        .withColumn("real_growth_pct", growth_pct(constant_value, prior_year_value))
    )


def _deduplicate_figures(facts: DataFrame) -> DataFrame:
    """Return one row per figure, flagged as ``rivalled`` if it comes from multiple workbooks or row positions."""
    is_ambiguous = (F.min("workbook_id") != F.max("workbook_id")) | (
        F.min("row_pos") != F.max("row_pos")
    )
    return (
        with_text_key(facts, "sector")
        .groupBy(*GDP_FIGURE_KEY)
        .agg(*alias_columns(rivalled=is_ambiguous, value=F.max("value")))
    )


def _sector_year_window() -> WindowSpec:
    return Window.partitionBy(*SECTOR_YEAR_KEY)


def _q4_residual() -> Column:
    """Return a row's value minus the sum of Q1-Q3 for its year, or null if any of these is missing."""
    q1_to_q3_value = F.when(F.col("quarter").between(1, 3), F.col("value"))
    is_complete = F.count(q1_to_q3_value).over(_sector_year_window()) == 3
    return F.when(
        is_complete, F.col("value") - F.sum(q1_to_q3_value).over(_sector_year_window())
    ).try_cast(FIGURE_TYPE)
