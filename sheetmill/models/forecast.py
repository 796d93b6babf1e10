"""Forecast the latest month of each trade series from the preceding months.

Each series is fitted with a weighted ridge regression of its log value on a trend and annual seasonality.
Time is a numeric feature, so missing months need no imputation. The normal equations are aggregated as sums
and solved with column expressions, so millions of series are fitted in one pass without Python UDFs.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.periods import month_index, month_of, year_of
from sheetmill.operators.relational import alias_columns
from sheetmill.operators.trade import SERIES_KEY

HALF_LIFE_YEARS = 2.0
RIDGE_PENALTY = 0.3
# Values more than this factor above or below the series median are treated as unit errors and excluded from the fit.
GROSS_ERROR_FACTOR = 20.0


def forecast_latest(current_df: DataFrame, min_months: int) -> DataFrame:
    """Hold out the latest positive value of each series as ``actual`` and compute its ``forecast``.

    ``naive`` is the previous value, included as a baseline. Series shorter than ``min_months`` are dropped.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    period = F.col("period")
    latest_period = F.col("latest")
    log_value = F.col("level")
    is_history = period < latest_period
    observations = (
        current_df.filter(F.col("value") > 0)
        .select(*SERIES_KEY, "value", month_index().alias("period"))
        .withColumns(
            {
                "latest": F.max(period).over(series_window),
                "months": F.count("*").over(series_window),
            }
        )
        .filter(F.col("months") >= max(min_months, 2))
        .withColumn("level", F.when(is_history, F.log("value")))
        .withColumn("usual", F.percentile_approx(log_value, 0.5).over(series_window))
    )

    # Every feature is 0 in the held-out month, so the fitted intercept is the forecast.
    offset_years = (period - latest_period) / 12
    features = {
        "trend": offset_years,
        "sine": F.sin(math.tau * offset_years),
        "cosine": F.cos(math.tau * offset_years) - 1,
    }
    is_inlier = F.abs(log_value - F.col("usual")) <= math.log(GROSS_ERROR_FACTOR)
    weight = F.when(is_inlier, F.pow(2, offset_years / HALF_LIFE_YEARS))
    terms = [*features, "one", "level"]
    equations = (
        observations.withColumns({**features, "one": F.lit(1.0), "weight": weight})
        .groupBy(*SERIES_KEY, "latest", "usual")
        .agg(
            F.count(log_value).cast("int").alias("history_months"),
            F.max_by("value", period).alias("actual"),
            F.max_by("value", F.when(is_history, period)).alias("naive"),
            *(
                _moment(a, b, penalised=a == b and a in features)
                for a, b in combinations_with_replacement(terms, 2)
            ),
        )
    )
    for i, feature in enumerate(features):
        equations = _eliminate(equations, feature, terms[i + 1 :])

    max_log_deviation = math.log(GROSS_ERROR_FACTOR)
    intercept = F.coalesce(F.try_divide("one_level", "one_one"), "usual")
    forecast = F.exp(
        F.least(
            F.greatest(intercept, F.col("usual") - max_log_deviation),
            F.col("usual") + max_log_deviation,
        )
    )
    holdout_period_cols = alias_columns(
        year=year_of(latest_period), month=month_of(latest_period)
    )
    return equations.select(
        *SERIES_KEY,
        *holdout_period_cols,
        "history_months",
        "actual",
        "naive",
        forecast.alias("forecast"),
    )


def _moment(a: str, b: str, *, penalised: bool) -> Column:
    return (
        F.sum(F.col("weight") * F.col(a) * F.col(b)) + RIDGE_PENALTY * penalised
    ).alias(f"{a}_{b}")


def _eliminate(
    equations: DataFrame, pivot: str, remaining_terms: list[str]
) -> DataFrame:
    """Apply one step of Gaussian elimination to the symmetric normal equations."""

    def reduce_entry(a: str, b: str) -> Column:
        return F.col(f"{a}_{b}") - F.col(f"{pivot}_{a}") * F.col(
            f"{pivot}_{b}"
        ) / F.col(f"{pivot}_{pivot}")

    return equations.withColumns(
        {
            f"{a}_{b}": reduce_entry(a, b)
            for a, b in combinations_with_replacement(remaining_terms, 2)
        }
    )
