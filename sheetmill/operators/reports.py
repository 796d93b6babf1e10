"""Resolve each listed report to its article, attachment and object store key."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.addresses import bronze_key
from sheetmill.functions.periods import month_of, title_month, title_year
from sheetmill.operators import listings
from sheetmill.operators.articles import extract_attachments
from sheetmill.operators.fetches import is_successful_fetch
from sheetmill.operators.relational import (
    get_latest_per_key,
    join_skewed,
    alias_columns,
    prefilter_by_keys,
    union_all,
)
from sheetmill.schemas import URL_KEY, FILE_KEY, REPORT_PERIOD

MonthSource = Literal["countdown", "title"]

REJECT_DETAILS = {
    "no_container": "the listing page has no container of posts",
    "no_link": "the listing has no link left for this title",
    "no_period": "the year or month of the report is unknown",
    "no_article": "the article has no good fetch",
    "no_attachment": "the article links to no workbook",
    "fetch_failed": "every request for the workbook failed",
    "not_fetched": "the workbook was never requested",
}


def get_dated_reports(
    sequenced_pages: DataFrame, month_source: MonthSource
) -> DataFrame:
    """Extract reports from sequenced listing pages, with ``report_year``, ``title_month`` and ``report_month``."""
    reports = listings.extract_report_titles(sequenced_pages).withColumns(
        {"report_year": title_year("title"), "title_month": title_month("title")}
    )
    if month_source == "title":
        return reports.withColumn("report_month", F.col("title_month")).drop(
            "report_no"
        )
    if month_source == "countdown":
        return count_down_months(reports).drop("report_no")
    raise ValueError(f"months must be 'countdown' or 'title', not {month_source!r}")


def count_down_months(reports: DataFrame) -> DataFrame:
    """Assign ``report_month`` by counting back one month per report from the first title that states a month.

    Each month depends only on the report's offset from that seed, so no task scans an archive sequentially.
    """
    seeds = (
        reports.filter(F.isnotnull("title_month"))
        .groupBy("archive_id")
        .agg(
            F.min("report_no").alias("seed_no"),
            F.min_by("title_month", "report_no").alias("seed_month"),
        )
    )
    offset = F.col("report_no") - F.col("seed_no")
    month = F.when(offset >= 0, month_of(F.col("seed_month") - 1 - offset))
    return join_skewed(reports, seeds, ["archive_id"], "left").select(
        *reports.columns, month.alias("report_month")
    )


def audit_countdown(reports: DataFrame) -> DataFrame:
    """Count mismatches between countdown months and title months per archive, and locate the first one."""
    shift = F.pmod(F.col("report_month") - F.col("title_month"), 12)
    mismatch_seq = F.when(shift != 0, F.col("seq"))
    return reports.groupBy("archive_id").agg(
        F.count("*").alias("reports"),
        F.count_if(F.isnull("report_year") | F.isnull("report_month")).alias(
            "no_period"
        ),
        F.count(mismatch_seq).alias("mismatches"),
        F.min(mismatch_seq).alias("first_mismatch_seq"),
        F.min_by(shift, mismatch_seq).alias("first_shift"),
    )


def discover(
    sequenced_pages: DataFrame, article_log: DataFrame, month_source: MonthSource
) -> DataFrame:
    """Return one row per listed report, with its article, attachment, period, ``status`` and ``bronze_key``.

    Only articles linked from ``sequenced_pages`` are parsed.
    """
    status = (
        F.when(F.isnull("article_url"), "no_link")
        .when(F.isnull("report_year") | F.isnull("report_month"), "no_period")
        .when(F.isnull("fetch_id"), "no_article")
        .when(F.isnull("attachment_url"), "no_attachment")
        .otherwise("ok")
    )
    links = sequenced_pages.select("archive_id", F.explode("links").alias("url"))
    attachments = extract_attachments(prefilter_by_keys(article_log, links, URL_KEY))
    articles = attachments.select(
        "archive_id", F.col("url").alias("article_url"), "fetch_id", "attachment_url"
    )
    reports = listings.with_links(
        get_dated_reports(sequenced_pages, month_source), sequenced_pages
    ).withColumnRenamed("link", "article_url")
    return (
        join_skewed(reports, articles, ["archive_id", "article_url"], "left")
        .select(
            "archive_id",
            "seq",
            "title",
            "article_url",
            "attachment_url",
            *REPORT_PERIOD,
            status.alias("status"),
        )
        .withColumn(
            "bronze_key",
            F.when(
                F.col("status") == "ok", bronze_key(*REPORT_PERIOD, "attachment_url")
            ),
        )
    )


def with_download_status(reports: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add ``download`` to discovered reports: 'ok', 'fetch_failed', 'not_fetched', or null if ``status`` is not 'ok'."""
    outcome = F.when(F.bool_or(is_successful_fetch(downloads)), "ok").otherwise(
        "fetch_failed"
    )
    outcomes = downloads.groupBy(
        "archive_id", F.col("url").alias("attachment_url")
    ).agg(outcome.alias("download"))
    download_status = F.when(
        F.col("status") == "ok", F.coalesce("download", F.lit("not_fetched"))
    )
    joined = join_skewed(reports, outcomes, ["archive_id", "attachment_url"], "left")
    return joined.select(*reports.columns, download_status.alias("download"))


def select_reports_to_store(reports: DataFrame) -> DataFrame:
    """Deduplicate successfully downloaded reports by object key (``path``), keeping the one listed last."""
    downloaded = reports.filter(F.col("download") == "ok").withColumnRenamed(
        "bronze_key", "path"
    )
    return get_latest_per_key(downloaded.drop("status", "download"), FILE_KEY, ["seq"])


def rejects(pages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the listing pages, reports and downloads that produced no stored workbook, with rejection reasons."""

    def format_rejects(
        stage: str,
        failed_df: DataFrame,
        position_col: str,
        url_col: str,
        reason_col: str,
    ) -> DataFrame:
        reject_cols = alias_columns(
            stage=F.lit(stage),
            position=F.col(position_col),
            url=F.col(url_col),
            reason=F.col(reason_col),
        )
        return failed_df.select("archive_id", *reject_cols)

    invalid_pages = pages.filter(F.isnull("titles")).withColumn(
        "reason", F.lit("no_container")
    )
    details = F.map_from_arrays(
        F.lit(list(REJECT_DETAILS)), F.lit(list(REJECT_DETAILS.values()))
    )
    return union_all(
        [
            format_rejects("listing", invalid_pages, "page_no", "url", "reason"),
            format_rejects(
                "report",
                reports.filter(F.col("status") != "ok"),
                "seq",
                "article_url",
                "status",
            ),
            format_rejects(
                "download",
                reports.filter(F.col("download") != "ok"),
                "seq",
                "attachment_url",
                "download",
            ),
        ]
    ).withColumn("detail", details[F.col("reason")])


def get_pending_urls(reports: DataFrame) -> DataFrame:
    """Return the distinct article and attachment URLs that still need to be fetched, with their ``kind``."""
    is_article_pending = F.col("status") == "no_article"
    return (
        reports.filter(is_article_pending | (F.col("download") != "ok"))
        .withColumn(
            "url",
            F.when(is_article_pending, F.col("article_url")).otherwise(
                F.col("attachment_url")
            ),
        )
        .select(
            *URL_KEY,
            F.when(is_article_pending, "article").otherwise("download").alias("kind"),
        )
        .distinct()
    )
