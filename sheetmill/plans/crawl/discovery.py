"""Discover reports in the fetched pages, store their workbooks, and track rejects and pending fetches.

``stop_marker`` truncates each archive's listing at the first title that contains it; ``None`` disables the cutoff.
``months`` controls whether a report's month is counted down from the latest report or parsed from its title.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.operators import fetches, listings, reports
from sheetmill.operators.relational import filter_by_ids, union_all
from sheetmill.operators.reports import MonthSource
from sheetmill.schemas import URL_KEY, FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_input, read_pages

# Listings are sorted newest first, so by default a crawl covers reports from 2025 onwards.
STOP_MARKER = "2024"


@dataclass(frozen=True)
class Crawl:
    """DataFrames for each step of processing one set of fetch logs. Shared intermediate results are computed once."""

    spark: SparkSession
    data_dir: str
    stop_marker: str | None = STOP_MARKER
    months: MonthSource = "countdown"

    def input(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def pages(self) -> DataFrame:
        """The parsed listing pages."""
        fetch_log = read_pages(self.spark, self.data_dir, "listing_pages")
        return stage(
            listings.parse_listing_pages(fetch_log, self.input("report_archives"))
        )

    @cached_property
    def chained(self) -> DataFrame:
        """The listing pages up to the stop marker, each with its position in the archive."""
        return stage(listings.sequence_pages(self.pages, self.stop_marker))

    @cached_property
    def discovered(self) -> DataFrame:
        """The listed reports with their articles, attachments and keys."""
        return reports.discover(
            self.chained,
            read_pages(self.spark, self.data_dir, "article_pages"),
            self.months,
        )

    @cached_property
    def followed(self) -> DataFrame:
        """The discovered reports with their download status."""
        return stage(
            reports.with_download_status(self.discovered, self.input("downloads"))
        )

    def chosen_downloads(self) -> DataFrame:
        """Return the key and period of each workbook to store, with the ``fetch_id`` of its latest successful download."""
        reports_to_store = reports.select_reports_to_store(
            self.followed
        ).withColumnRenamed("attachment_url", "url")
        latest_fetches = fetches.get_latest_fetches(self.input("downloads"))
        return latest_fetches.join(reports_to_store, list(URL_KEY)).select(
            *FILE_KEY, *REPORT_PERIOD, "fetch_id"
        )

    def objects(self) -> DataFrame:
        """Return the key, period and ``content`` of each workbook to store. Other downloads are filtered out at the scan."""
        selected = stage(self.chosen_downloads())
        contents = filter_by_ids(
            self.input("downloads").select("fetch_id", "content"),
            selected.select("fetch_id"),
        )
        return selected.join(contents.dropDuplicates(["fetch_id"]), "fetch_id").drop(
            "fetch_id"
        )

    def log_rejects(self, out_dir: str) -> DataFrame:
        """Overwrite the reject log and return it."""
        return publish(
            reports.rejects(self.pages, self.followed), f"{out_dir}/crawl_rejects"
        )


def zip_titles_links(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """Truncate each archive's listing at the stop marker and pair titles with links by position."""
    sequenced_pages = Crawl(spark, data_dir, stop_marker).chained
    return listings.with_links(
        listings.explode_titles(sequenced_pages).drop("pos"), sequenced_pages
    )


def month_countdown(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """Infer each report's month by counting down from the first title that contains a month."""
    return reports.get_dated_reports(
        Crawl(spark, data_dir, stop_marker).chained, "countdown"
    )


def countdown_audit(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """Audit each archive for mismatches between inferred and title months, which indicate misfiled reports."""
    return reports.audit_countdown(
        month_countdown(spark, data_dir, stop_marker=stop_marker)
    )


def discover_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_marker: str | None = STOP_MARKER,
    months: MonthSource = "countdown",
) -> DataFrame:
    """Parse listing and article pages into one row per report, with its period, attachment and key."""
    return Crawl(spark, data_dir, stop_marker, months).discovered


def crawl_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover reports for all years, dating each by its title so that a gap does not shift other reports."""
    return discover_reports(spark, data_dir, stop_marker=None, months="title")


def crawl_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stop_marker: str | None = STOP_MARKER,
) -> DataFrame:
    """Log every listing page, report and download that yields no stored workbook, with the reject reason."""
    return Crawl(spark, data_dir, stop_marker).log_rejects(
        resolve_output_dir(spark, out_dir, "crawl")
    )


def crawl_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stop_marker: str | None = STOP_MARKER,
) -> DataFrame:
    """Write the URLs that still need to be fetched, with their attempt counts and last status."""
    crawl = Crawl(spark, data_dir, stop_marker)
    next_pages = listings.find_next_pages(
        crawl.pages, crawl.input("report_archives"), stop_marker
    )
    pending_urls = reports.get_pending_urls(crawl.followed).unionByName(
        next_pages.withColumn("kind", F.lit("listing"))
    )
    attempts = union_all(
        fetches.attempts(crawl.input(name)).withColumn("kind", F.lit(kind))
        for kind, name in fetches.FETCH_LOGS.items()
    )
    join_keys = ["archive_id", "kind", "url"]
    to_fetch = pending_urls.join(attempts, join_keys, "left").select(
        *join_keys,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("status").alias("last_status"),
    )
    return publish(to_fetch, f"{resolve_output_dir(spark, out_dir, 'crawl')}/to_fetch")
