"""Build monthly series from published trade figures and compute derived metrics.

Windows are partitioned by a single series or year, with at most one row per month, so their size is
bounded by the number of months regardless of archive size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.numbers import growth_pct, safe_ratio
from sheetmill.functions.periods import month_index, month_of, quarter_of, year_of
from sheetmill.functions.text import has_key, key_equals, text_key
from sheetmill.operators.relational import (
    get_latest_workbooks,
    alias_columns,
    filter_to_latest_workbook,
    with_text_key,
)
from sheetmill.schemas import EDITION_ORDER, PRECEDENCE_ORDER, TOTAL_TYPE
from sheetmill.scratch import stage

TRADE_MONTH_KEY = ("archive_id", "flow", "year", "month")
SERIES_KEY = ("archive_id", "flow", "product_key")
CURRENT_COLUMNS = (
    *TRADE_MONTH_KEY,
    "product_key",
    "product",
    "vintage",
    "workbook_id",
    "quantity",
    "value",
)

# Assembled cars are reported as an "of which" line, so summing over products would double-count them.
ASSEMBLED_CARS_KEY = "otonguyenchiec"


def get_current_figures(facts: DataFrame) -> DataFrame:
    """Return one figure per product and month, from the highest-precedence workbook for the month and flow.

    A restatement supersedes the first estimate, and a new edition replaces the whole table.
    """
    return to_current_figures(resolve_fact_precedence(facts))


def resolve_fact_precedence(facts: DataFrame) -> DataFrame:
    """Keep the first row per ``product_key``, including empty keys, from each month's highest-precedence workbook.

    The result can replace ``facts`` in incremental loads. Each product is first deduplicated to its
    top-ranked row. Spark also applies this window group limit within each task, which reduces
    duplicates and superseded editions before the shuffle.
    """
    precedence_window = Window.partitionBy(*TRADE_MONTH_KEY, "product_key").orderBy(
        *map(F.desc, PRECEDENCE_ORDER), "row_pos"
    )
    ranked = facts.withColumn("product_key", text_key("product")).withColumn(
        "rank", F.row_number().over(precedence_window)
    )
    deduped = ranked.filter(F.col("rank") == 1).drop("rank")
    return deduped.join(
        get_latest_workbooks(facts, TRADE_MONTH_KEY, PRECEDENCE_ORDER),
        [*TRADE_MONTH_KEY, "workbook_id"],
        "left_semi",
    )


def to_current_figures(resolved_facts: DataFrame) -> DataFrame:
    """Select current figures from precedence-resolved facts, dropping rows whose product label has no letters."""
    return resolved_facts.filter(has_key("product")).select(*CURRENT_COLUMNS)


def compute_revisions(facts: DataFrame) -> DataFrame:
    """Pair each first estimate with its restatement in the next report and compute the difference."""

    def first_value(vintage: str) -> Column:
        return F.min_by(
            "value", F.when(F.col("vintage") == vintage, F.col("row_pos"))
        ).alias(f"{vintage}_value")

    revision = F.col("restated_value") - F.col("reported_value")
    return (
        with_text_key(
            filter_to_latest_workbook(
                facts, [*TRADE_MONTH_KEY, "vintage"], EDITION_ORDER
            ),
            "product",
        )
        .groupBy(*TRADE_MONTH_KEY, "product_key")
        .agg(first_value("reported"), first_value("restated"))
        .filter(revision.isNotNull())
        .withColumns(
            {
                "revision": revision.cast(TOTAL_TYPE),
                "revision_pct": 100 * safe_ratio(revision, F.abs("reported_value")),
            }
        )
    )


def balance(current_figures: DataFrame) -> DataFrame:
    """Compute monthly exports, imports, trade balance and year-to-date balance per archive."""
    ytd_window = Window.partitionBy("archive_id", "year").orderBy("month")
    return (
        _exclude_assembled_cars(current_figures)
        .groupBy("archive_id", "year", "month")
        .agg(
            *(
                F.sum(F.when(F.col("flow") == flow, F.col("value"))).alias(f"{flow}s")
                for flow in ("export", "import")
            )
        )
        .withColumn("balance", F.col("exports") - F.col("imports"))
        .withColumn("ytd_balance", F.sum("balance").over(ytd_window))
        .withColumn("ytd_months", F.count("balance").over(ytd_window).cast("int"))
    )


def quarterly_totals(monthly: DataFrame) -> DataFrame:
    """Sum the output of :func:`balance` by quarter. A flow's total is null unless all three months have a value."""
    return monthly.groupBy(
        "archive_id", "year", quarter_of(month_index()).alias("quarter")
    ).agg(
        *(
            F.when(F.count(flow) == 3, F.sum(flow)).alias(flow)
            for flow in ("exports", "imports")
        )
    )


def compute_growth(current_figures: DataFrame) -> DataFrame:
    """Compute MoM and YoY growth and the rolling 12-month sum. A metric is null if a month it needs is missing."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(month_index())
    rolling_window = series_window.rangeBetween(-11, 0)

    def growth_since(lag_months: int) -> Column:
        return growth_pct(
            F.col("value"),
            F.max("value").over(series_window.rangeBetween(-lag_months, -lag_months)),
        )

    measures = alias_columns(
        month_growth_pct=growth_since(1),
        year_growth_pct=growth_since(12),
        rolling_value=F.when(
            F.count("value").over(rolling_window) == 12,
            F.sum("value").over(rolling_window),
        ),
    )
    return current_figures.select(*TRADE_MONTH_KEY, "product_key", "value", *measures)


def rank_top_products(current_figures: DataFrame, top_n: int) -> DataFrame:
    """Return the top N products by value per archive, flow and year, with their share of the total.

    The total is aggregated separately so that Spark can apply the rank limit before the shuffle.
    """
    group_cols = ["archive_id", "flow", "year"]
    yearly = stage(_aggregate_yearly_values(current_figures))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("value"), "product_key"
    )
    return (
        yearly.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            yearly.groupBy(*group_cols).agg(F.sum("value").alias("total")), group_cols
        )
        .select(
            *group_cols,
            "place",
            "product_key",
            "value",
            "months",
            safe_ratio(F.col("value"), F.col("total")).alias("share"),
        )
    )


def roll_up_yearly_totals(current_figures: DataFrame, archives: DataFrame) -> DataFrame:
    """Aggregate yearly totals across archives at four levels: area and product, area, product, and grand total."""
    area = F.col("area")
    product = F.col("product_key")
    level = F.concat_ws(
        "_", F.when(area.isNotNull(), "area"), F.when(product.isNotNull(), "product")
    )
    grouping_sets = [
        ["flow", "year", *dims]
        for dims in (["area", "product_key"], ["area"], ["product_key"], [])
    ]
    return (
        _aggregate_yearly_values(current_figures)
        .join(archives.select("archive_id", "area"), "archive_id", "left")
        .withColumn("area", F.coalesce(area, F.lit("unknown")))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("value").alias("value"),
            F.count_distinct("archive_id").alias("archives"),
        )
        .select(F.when(level == "", "all").otherwise(level).alias("level"), "*")
    )


def pivot_by_month(current_figures: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with a column per month and the year's latest product label."""
    month_cols = [
        F.max(F.when(F.col("month") == n, F.col("value"))).alias(f"value_of_month_{n}")
        for n in range(1, 13)
    ]
    grouped = current_figures.groupBy("archive_id", "flow", "year", "product_key")
    return grouped.agg(F.max_by("product", "month").alias("product"), *month_cols)


def find_missing_months(facts: DataFrame) -> DataFrame:
    """Find months missing from each flow's reports and flag those that the next report restates."""
    flow_key = ["archive_id", "flow"]
    fact_month = F.col("printed")
    period = F.col("period")
    preceding_window = Window.partitionBy(*flow_key).orderBy(fact_month)
    following_window = (
        Window.partitionBy(*flow_key)
        .orderBy(fact_month.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reported_month = F.when(F.col("reported"), fact_month)
    boundary_cols = {
        "last_report": F.max(reported_month).over(preceding_window),
        "next_report": F.min(reported_month).over(following_window),
        "next_printed": F.min(fact_month).over(following_window),
    }
    gap_cols = alias_columns(
        year=year_of(period),
        month=month_of(period),
        gap_months=F.col("next_report") - F.col("last_report") - 1,
        fillable=F.col("restated") & (period == fact_month),
    )
    return (
        facts.groupBy(*flow_key, month_index().alias("printed"))
        .agg(
            *(
                F.bool_or(F.col("vintage") == vintage).alias(vintage)
                for vintage in ("reported", "restated")
            )
        )
        .withColumns(boundary_cols)
        .withColumn(
            "period", F.explode(F.sequence(fact_month, F.col("next_printed") - 1))
        )
        .filter((period > F.col("last_report")) & (period < F.col("next_report")))
        .select(*flow_key, *gap_cols)
    )


def find_unit_value_outliers(
    current_figures: DataFrame, factor: float, min_months: int
) -> DataFrame:
    """Find figures whose unit value differs from the series median by more than a factor of ``factor``."""
    series_window = Window.partitionBy(*SERIES_KEY)
    unit_value = F.col("unit_value")
    median = F.col("median_unit_value")
    return (
        current_figures.filter((F.col("quantity") > 0) & (F.col("value") > 0))
        .select(
            *SERIES_KEY,
            "year",
            "month",
            safe_ratio(F.col("value"), F.col("quantity")).alias("unit_value"),
        )
        .withColumns(
            {
                "median_unit_value": F.median(unit_value).over(series_window),
                "months": F.count("*").over(series_window),
            }
        )
        .filter(
            (F.col("months") >= min_months)
            & ((unit_value > median * factor) | (unit_value < median / factor))
        )
        .drop("months")
    )


def estimate_value_quantiles(
    facts: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute approximate quantiles of first estimates per flow and year, using a bounded-size sketch.

    The sketch uses doubles, so a second aggregation recovers the exact decimal for each quantile.
    The broadcast side of that join has only two rows per year.
    """
    group_cols = ["flow", "year"]
    value = F.col("value")
    figures = (
        facts.filter((F.col("vintage") == "reported") & value.isNotNull())
        .select("workbook_id", "row_pos", *group_cols, value)
        .distinct()
        .select(*group_cols, value, value.cast("double").alias("rounded"))
    )
    estimates = figures.groupBy(*group_cols).agg(
        F.percentile_approx("rounded", list(quantiles.values()), 1000).alias("at")
    )
    exact_values = [
        F.min(F.when(F.col("rounded") == F.col("at")[i], value)).alias(name)
        for i, name in enumerate(quantiles)
    ]
    return (
        figures.join(F.broadcast(estimates), group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("figures"), *exact_values)
    )


def _exclude_assembled_cars(current_figures: DataFrame) -> DataFrame:
    """Exclude assembled cars. A filter on ``product_key`` would be pushed down to the scan and recompute the key."""
    return current_figures.filter(~key_equals("product", ASSEMBLED_CARS_KEY))


def _aggregate_yearly_values(current_figures: DataFrame) -> DataFrame:
    non_null_figures = _exclude_assembled_cars(current_figures).filter(
        F.isnotnull("value")
    )
    return non_null_figures.groupBy(*SERIES_KEY, "year").agg(
        F.sum("value").alias("value"), F.count("*").alias("months")
    )
