"""Structured Streaming jobs.

Each job stores its tables and checkpoint in ``out_dir``, processes the available input in at least
``batches`` micro-batches, and returns its output table. A later call resumes from the checkpoint.
If ``every`` is set to a trigger interval, such as '5 minutes', the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.periods import title_year
from sheetmill.operators.fetches import FETCH_LOGS
from sheetmill.schemas import FILE_KEY
from sheetmill.sinks.silver import SilverStore
from sheetmill.streaming import crawl_monitor
from sheetmill.streaming.merges import CurrentTradeSink, LatestObjectsSink
from sheetmill.streaming.runtime import DEFAULT_BATCHES, StreamJob


def stream_bronze_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of object writes into the bronze table, keeping the latest content for each key."""
    job = StreamJob(spark, data_dir, "bronze_store", out_dir, batches, every)
    sink = LatestObjectsSink(spark, job.out_dir)
    job.for_each_batch(job.input("bronze_objects"), sink.merge)
    return sink.read().select(
        *FILE_KEY, "put_id", "stored_at", "size", "sha256", "writes"
    )


def stream_extract_all(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Extract GDP, trade and investment from workbooks as they arrive, keeping the silver tables up to date."""
    job = StreamJob(spark, data_dir, "extract_all", out_dir, batches, every)
    silver = SilverStore(spark, job.out_dir)
    job.for_each_batch(job.input("bronze_objects"), silver.catch_up)
    return silver.facts()


def stream_trade_current(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Keep the current trade figures up to date as estimates, restatements and corrections arrive."""
    job = StreamJob(spark, data_dir, "trade_current", out_dir, batches, every)
    sink = CurrentTradeSink(spark, job.out_dir)
    job.for_each_batch(job.input("trade_facts"), lambda batch, _: sink.merge(batch))
    return sink.read()


def stream_new_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Stream the fetched listing pages and record when each report was first and last seen."""
    job = StreamJob(spark, data_dir, "reports_seen", out_dir, batches, every)
    occurrences = crawl_monitor.aggregate_report_occurrences(job.input("listing_pages"))
    return job.upsert(
        occurrences, ["archive_id", "title"], title_year=title_year("title")
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Monitor the crawl: count requests, failures and timeouts per archive and hour."""
    job = StreamJob(spark, data_dir, "fetch_health", out_dir, batches, every)
    health_metrics = crawl_monitor.aggregate_hourly_health(
        {kind: job.input(name) for kind, name in FETCH_LOGS.items()}
    )
    hour_start = F.col("hour_start")
    return job.upsert(
        health_metrics,
        ["archive_id", "kind", "hour_start"],
        year=F.year(hour_start),
        month=F.month(hour_start),
    )


def stream_attachment_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
    within_seconds: int = 3600,
) -> DataFrame:
    """Match article fetches to subsequent workbook downloads with a stream-stream join."""
    job = StreamJob(spark, data_dir, "attachment_downloads", out_dir, batches, every)
    matched_downloads = crawl_monitor.attachment_downloads(
        job.input("article_pages"), job.input("downloads"), within_seconds
    )
    return job.append(matched_downloads)
