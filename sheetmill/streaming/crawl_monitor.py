"""Stateful transformations of the streaming fetch logs.

Duplicate requests and join matches may arrive arbitrarily late, so no watermark is set. Response bodies
are processed and dropped before the first stateful operator, so the state holds only IDs, URLs and counts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import markup
from sheetmill.functions.periods import is_report_title
from sheetmill.operators.articles import select_attachment_url
from sheetmill.operators.fetches import get_successful_fetches, is_successful_fetch
from sheetmill.operators.listings import extract_container, titles_in
from sheetmill.operators.relational import alias_columns, union_all

_MICROSECONDS_PER_SECOND = 1_000_000


def aggregate_report_occurrences(listing_log: DataFrame) -> DataFrame:
    """Compute the first-seen time, last-seen time and fetch count for each archive and report title."""
    titles = F.array_distinct(
        F.filter(titles_in(extract_container("html")), is_report_title)
    )
    return (
        get_successful_fetches(listing_log, titles=titles)
        .dropDuplicates(["fetch_id"])
        .select("archive_id", F.explode("titles").alias("title"), "fetched_at")
        .groupBy("archive_id", "title")
        .agg(
            *alias_columns(
                first_seen=F.min("fetched_at"),
                last_seen=F.max("fetched_at"),
                fetches=F.count("*"),
            )
        )
    )


def aggregate_hourly_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count requests and their outcomes by archive, log ``kind`` and one-hour tumbling window."""

    def classify_fetches(kind: str, log: DataFrame) -> DataFrame:
        outcome = (
            F.when(is_successful_fetch(log), "good")
            .when(F.isnull("status"), "timeouts")
            .otherwise("failures")
        )
        return log.select(
            "archive_id",
            "fetch_id",
            "fetched_at",
            *alias_columns(kind=F.lit(kind), outcome=outcome),
        )

    counts = {
        name: F.count_if(F.col("outcome") == name)
        for name in ("good", "timeouts", "failures")
    }
    return (
        union_all(classify_fetches(kind, log) for kind, log in logs.items())
        .dropDuplicates(["kind", "fetch_id"])
        .groupBy("archive_id", "kind", F.window("fetched_at", "1 hour"))
        .agg(*alias_columns(fetches=F.count("*"), **counts))
        .select(
            "archive_id",
            "kind",
            F.col("window.start").alias("hour_start"),
            "fetches",
            *counts,
        )
    )


def attachment_downloads(
    article_log: DataFrame, download_log: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each article fetch to the downloads of its attachment in the following ``within_seconds``.

    The join key includes a time bucket of that length, and each article is replicated to its own bucket
    and the next. This spreads hot URLs across tasks to reduce skew, and compares each download only
    with articles fetched around the same time.
    """
    max_delay_micros = within_seconds * _MICROSECONDS_PER_SECOND
    time_bucket = F.call_function(
        "div", _to_epoch_micros("fetched_at"), F.lit(max_delay_micros)
    )
    articles = (
        get_successful_fetches(
            article_log, attachment_url=select_attachment_url(markup.links("html"))
        )
        .dropDuplicates(["fetch_id"])
        .select(
            "archive_id",
            "attachment_url",
            *alias_columns(
                article_fetch_id=F.col("fetch_id"),
                linked=_to_epoch_micros("fetched_at"),
            ),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
        )
    )
    downloads = (
        get_successful_fetches(download_log, size=F.length("content").cast("bigint"))
        .dropDuplicates(["fetch_id"])
        .withColumnsRenamed({"url": "attachment_url", "fetch_id": "download_fetch_id"})
        .withColumns(
            {"downloaded": _to_epoch_micros("fetched_at"), "slot": time_bucket}
        )
    )
    delay_micros = F.col("downloaded") - F.col("linked")
    return (
        articles.join(downloads, ["archive_id", "attachment_url", "slot"])
        .filter(delay_micros.between(0, max_delay_micros))
        .withColumn("delay_seconds", F.floor(delay_micros / _MICROSECONDS_PER_SECOND))
        .select(
            "article_fetch_id",
            "download_fetch_id",
            "archive_id",
            "attachment_url",
            "delay_seconds",
            "size",
        )
    )


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 0001-01-01, regardless of session time zone."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("0001-01-01").cast("timestamp_ntz"), timestamp_col
    )
