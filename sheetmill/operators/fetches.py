"""Query fetch logs for the latest successful request and the number of attempts per URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.relational import get_latest_per_key, alias_columns
from sheetmill.schemas import URL_KEY

# The input table that logs each kind of request.
FETCH_LOGS = {
    "listing": "listing_pages",
    "article": "article_pages",
    "download": "downloads",
}

# Fetch IDs are not chronological, so they are only used as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_successful_fetch(fetch_log: DataFrame) -> Column:
    """Return a predicate for requests with status 200 and a non-null response body."""
    return (F.col("status") == 200) & F.isnotnull(
        "html" if "html" in fetch_log.columns else "content"
    )


def get_successful_fetches(fetch_log: DataFrame, **projections: Column) -> DataFrame:
    """Return successful fetches, with the given ``projections`` in place of the response body."""
    return fetch_log.filter(is_successful_fetch(fetch_log)).select(
        *URL_KEY, *FETCH_ORDER, *alias_columns(**projections)
    )


def get_latest_fetches(fetch_log: DataFrame, **projections: Column) -> DataFrame:
    """Return the latest successful fetch for each URL, ignoring any later failures.

    ``projections`` are evaluated during the scan, so only their results are shuffled, not the response bodies.
    """
    return get_latest_per_key(
        get_successful_fetches(fetch_log, **projections), URL_KEY, FETCH_ORDER
    )


def attempts(fetch_log: DataFrame) -> DataFrame:
    """Return the latest request for each URL, with the number of distinct requests as ``attempts``."""
    requests = fetch_log.select(*URL_KEY, *FETCH_ORDER, "status").distinct()
    return get_latest_per_key(requests, URL_KEY, FETCH_ORDER, attempts=F.count("*"))
