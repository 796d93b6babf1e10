"""Model the relationship between a product's initial estimates and their restated values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.relational import alias_columns


def fit_revisions(revisions: DataFrame, min_pairs: int) -> DataFrame:
    """Fit ``restated = factor * reported ** slope`` per flow and product using log-log least squares.

    The fit is a single aggregation of moments, so no task has to hold all of a product's pairs. The
    target is the revision rather than the restated value: the residuals are the same, but this avoids
    catastrophic cancellation between two large sums when the fit is close.
    """
    reported = F.col("reported_value")
    restated = F.col("restated_value")
    log_reported = F.log(reported)
    log_revision = F.log(restated) - log_reported
    revision_slope = F.regr_slope(log_revision, log_reported)
    mse = F.var_pop(log_revision) - revision_slope * F.covar_pop(
        log_revision, log_reported
    )
    fit_aggs = alias_columns(
        pairs=F.count("*"),
        slope=1 + revision_slope,
        factor=F.exp(F.regr_intercept(log_revision, log_reported)),
        rmse=F.sqrt(F.greatest(mse, F.lit(0.0))),
        varied=F.min(reported) < F.max(reported),
    )
    fitted = (
        revisions.filter((reported > 0) & (restated > 0))
        .groupBy("flow", "product_key")
        .agg(*fit_aggs)
    )
    return fitted.filter((F.col("pairs") >= min_pairs) & F.col("varied")).drop("varied")
