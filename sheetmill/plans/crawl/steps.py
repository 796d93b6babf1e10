"""Individual discovery steps as standalone jobs, for debugging problems with a site's pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import addresses, periods
from sheetmill.operators import listings
from sheetmill.plans.crawl.discovery import STOP_MARKER, Crawl
from sheetmill.plans.crawl.pages import listing_titles, page_anchors, page_numbers
from sheetmill.schemas import REPORT_PERIOD


def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-page URL for each fetched listing page."""
    pages = page_numbers(spark, data_dir).join(
        Crawl(spark, data_dir).input("report_archives"), "archive_id"
    )
    next_url = addresses.page_url(F.col("base_url"), F.col("page_no") + 1)
    return pages.select("archive_id", "page_no", "url", next_url.alias("next_url"))


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each archive's titles sequentially across all its pages."""
    return titles_until_marker(spark, data_dir, stop_marker=None)


def titles_until_marker(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """List each archive's titles before the first one that contains the stop marker."""
    return listings.explode_titles(Crawl(spark, data_dir, stop_marker).chained)


def links_until_marker(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """For each page up to the stop page, list the links before the first one that contains the stop marker."""
    return listings.explode_links(Crawl(spark, data_dir, stop_marker).chained)


def report_title_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter listed posts to those with a report title."""
    return listing_titles(spark, data_dir).filter(periods.is_report_title("title"))


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trailing year from every listed title, including non-report titles."""
    return listing_titles(spark, data_dir).withColumn(
        "title_year", periods.title_year("title")
    )


def title_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month from every listed title, including non-report titles."""
    return listing_titles(spark, data_dir).withColumn(
        "title_month", periods.title_month("title")
    )


def attachment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter article links to those that point to a workbook."""
    return page_anchors(spark, data_dir).filter(
        addresses.is_workbook_link(F.col("href"))
    )


def follow_links(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """Return each report's crawl progress: its article URL, attachment URL and download status."""
    report_statuses = Crawl(spark, data_dir, stop_marker).followed
    return report_statuses.select(
        "archive_id", "seq", "article_url", "attachment_url", "status", "download"
    )


def bronze_key(
    spark: SparkSession, data_dir: str, *, stop_marker: str | None = STOP_MARKER
) -> DataFrame:
    """Count reports per bronze key; a count above one is a key collision that overwrites a file."""
    valid_reports = Crawl(spark, data_dir, stop_marker).discovered.filter(
        F.col("status") == "ok"
    )
    return valid_reports.groupBy("archive_id", "bronze_key", *REPORT_PERIOD).agg(
        F.count("*").alias("reports")
    )
