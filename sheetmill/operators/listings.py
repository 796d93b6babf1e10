"""Parse an archive's paginated listing into one ordered list of posts.

Each page remains a single row, with arrays of titles and links, until its offset in the archive is known.
Sequence numbers then require only prefix sums over pages, which scales to archives of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import markup
from sheetmill.functions.addresses import parse_page_number, page_url
from sheetmill.functions.periods import is_report_title
from sheetmill.functions.text import take_until
from sheetmill.operators.fetches import get_latest_fetches
from sheetmill.operators.relational import (
    alias_columns,
    prefilter_by_keys,
    with_prefix_sums,
)
from sheetmill.schemas import URL_KEY

# CSS classes for a listing's post container and a post's next-release notice.
CONTAINER_CLASS = "archive-container"
NEXT_RELEASE_CLASS = "next-release"


def extract_container(html: Column | str) -> Column:
    """Extract the post container from a listing page, or return null if it is missing."""
    return markup.extract_first_element(html, "div", of_class=CONTAINER_CLASS)


def titles_in(container: Column | str) -> Column:
    """Extract post titles from a container, skipping decorative headings (those with a CSS class)."""
    return markup.extract_element_texts(container, "h3", lacking="class")


def links_in(container: Column | str) -> Column:
    """Extract post links from a container, skipping share and pagination links (those with a CSS class)."""
    return markup.links(container, lacking="class")


def with_page_numbers(pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Add ``page_no`` to fetched URLs, dropping those that are not listing pages of their archive."""
    return (
        pages.join(archives.select("archive_id", "base_url"), "archive_id")
        .select(
            *pages.columns,
            parse_page_number(F.col("base_url"), F.col("url")).alias("page_no"),
        )
        .filter(F.isnotnull("page_no"))
    )


def parse_listing_pages(
    fetches: DataFrame, archives: DataFrame, fields: Sequence[str] = ("titles", "links")
) -> DataFrame:
    """Return one row per listing page with ``titles``, ``links`` or both (null if the container is missing)."""
    parsers = {"titles": titles_in, "links": links_in}
    with_container = fetches.withColumn("container", extract_container("html"))
    pages = get_latest_fetches(
        with_container, **{name: parsers[name]("container") for name in fields}
    )
    return with_page_numbers(pages, archives).select(
        "archive_id", "page_no", "url", *fields
    )


def sequence_pages(pages: DataFrame, stop_marker: str | None) -> DataFrame:
    """Truncate each archive's listing at the stop marker and add each page's entry offsets.

    The first title containing the marker ends the archive. A link containing it truncates only the
    links on its own page. ``report_places`` holds the indices of the page's report titles.
    """
    titles = F.col("titles")
    truncated_pages = (
        pages.filter(titles.isNotNull())
        .withColumn("printed_titles", F.size(titles))
        .withColumns(
            {
                "titles": take_until(titles, stop_marker),
                "links": take_until(F.col("links"), stop_marker),
            }
        )
        .withColumn(
            "report_places",
            F.array_compact(
                F.transform(titles, lambda t, i: F.when(is_report_title(t), i))
            ),
        )
    )
    sequenced_pages = with_prefix_sums(
        truncated_pages,
        "archive_id",
        "page_no",
        cut_before=F.col("printed_titles") - F.size(titles),
        titles_before=F.size(titles),
        links_before=F.size("links"),
        reports_before=F.size("report_places"),
    )
    return sequenced_pages.filter(F.col("cut_before") == 0).drop(
        "printed_titles", "cut_before"
    )


def explode_titles(sequenced_pages: DataFrame) -> DataFrame:
    """Return one row per title, with its index in the page (``pos``) and in the archive (``seq``)."""
    return _explode_entries(sequenced_pages, "titles", "title")


def explode_links(sequenced_pages: DataFrame) -> DataFrame:
    """Return one row per link, with its index in the page (``pos``) and in the archive (``seq``)."""
    return _explode_entries(sequenced_pages, "links", "link")


def extract_report_titles(sequenced_pages: DataFrame) -> DataFrame:
    """Return one row per report title, with its index among all titles (``seq``) and among reports (``report_no``)."""
    pos = F.col("pos")
    return sequenced_pages.select(
        "*", F.posexplode("report_places").alias("nth", "pos")
    ).select(
        "archive_id",
        (F.col("titles_before") + pos).cast("int").alias("seq"),
        F.get("titles", pos).alias("title"),
        (F.col("reports_before") + F.col("nth")).alias("report_no"),
    )


def with_links(titles: DataFrame, sequenced_pages: DataFrame) -> DataFrame:
    """Join titles to links by archive and sequence number. ``link`` is null for unmatched titles."""
    return titles.join(
        explode_links(sequenced_pages).select("archive_id", "seq", "link"),
        ["archive_id", "seq"],
        "left",
    )


def find_next_pages(
    pages: DataFrame, archives: DataFrame, stop_marker: str | None
) -> DataFrame:
    """Return the URL of each archive's first missing page, unless the listing ends before that page.

    A listing ends at a page with no titles or with a title that contains the stop marker.
    """
    titles = F.col("titles")
    page_no = F.col("page_no")
    has_next_page = (F.size(titles) > 0) & (
        F.size(take_until(titles, stop_marker)) == F.size(titles)
    )
    fetched = pages.select(
        "archive_id", page_no, F.coalesce(has_next_page, F.lit(False)).alias("goes_on")
    )
    expected = pages.select("archive_id", (page_no + 1).alias("page_no")).union(
        archives.select("archive_id", F.lit(1))
    )
    pagination_state = (
        fetched.unionByName(expected, allowMissingColumns=True)
        .groupBy("archive_id", "page_no")
        .agg(F.max("goes_on").alias("goes_on"))
        .groupBy("archive_id")
        .agg(
            F.min(F.when(F.isnull("goes_on"), page_no)).alias("missing"),
            F.min(F.when(~F.col("goes_on"), page_no)).alias("end"),
        )
    )
    return (
        pagination_state.filter(F.isnull("end") | (F.col("missing") < F.col("end")))
        .join(archives, "archive_id")
        .select(
            "archive_id", page_url(F.col("base_url"), F.col("missing")).alias("url")
        )
    )


def find_next_releases(fetches: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the latest release date announced on each archive's first page, with its status.

    Every post announces the following release, so only the latest date is current.
    ``status`` is 'scheduled', 'overdue' (the date had passed when the page was fetched), 'no_date'
    or 'no_page'.
    """

    def parse_release_date(notice: Column) -> Column:
        return F.try_to_date(
            F.regexp_extract(notice, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", 0), "d/M/yyyy"
        )

    posts_html = F.coalesce(extract_container("html"), "html")
    notices = markup.extract_element_texts(
        posts_html, "span", of_class=NEXT_RELEASE_CLASS
    )
    first_pages = archives.select("archive_id", F.col("base_url").alias("url"))
    latest_date = F.array_max(F.transform(notices, parse_release_date))
    release_dates = get_latest_fetches(
        prefilter_by_keys(fetches, first_pages, URL_KEY), next_release_date=latest_date
    )
    days_ahead = F.datediff("next_release_date", F.col("fetched_at").cast("date"))
    status = (
        F.when(F.isnull("fetched_at"), "no_page")
        .when(days_ahead.isNull(), "no_date")
        .when(days_ahead < 0, "overdue")
        .otherwise("scheduled")
    )
    joined = first_pages.join(release_dates, list(URL_KEY), "left")
    return joined.select(
        *URL_KEY,
        "fetched_at",
        "next_release_date",
        *alias_columns(days_ahead=days_ahead, status=status),
    )


def _explode_entries(
    sequenced_pages: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    seq = (F.col(f"{array_col}_before") + F.col("pos")).cast("int").alias("seq")
    exploded = sequenced_pages.select(
        "*", F.posexplode(array_col).alias("pos", output_col)
    )
    return exploded.select("archive_id", seq, "page_no", "pos", output_col)
