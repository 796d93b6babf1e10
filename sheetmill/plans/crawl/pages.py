"""Jobs that extract titles, links and metadata from fetched listing pages and articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import periods
from sheetmill.operators import articles, fetches, graph, listings
from sheetmill.schemas import URL_KEY
from sheetmill.scratch import stage
from sheetmill.sources.inputs import read_input, read_pages


def page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched listing page with its page number and latest successful fetch."""
    fetch_log = read_input(spark, data_dir, "listing_pages")
    successful_fetches = fetches.attempts(
        fetch_log.filter(fetches.is_successful_fetch(fetch_log))
    )
    pages = listings.with_page_numbers(
        successful_fetches, read_input(spark, data_dir, "report_archives")
    )
    return pages.select(
        "archive_id", "page_no", "url", "fetch_id", F.col("attempts").alias("fetches")
    )


def listing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the post titles of every listing page, in document order."""
    return _explode_listing_entries(spark, data_dir, "titles", "title")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the post links of every listing page, in document order."""
    return _explode_listing_entries(spark, data_dir, "links", "href")


def title_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report titles in all listings and parse the year and month from each."""
    reports = listing_titles(spark, data_dir).filter(periods.is_report_title("title"))
    return reports.withColumns(
        {
            "title_year": periods.title_year("title"),
            "title_month": periods.title_month("title"),
        }
    )


def next_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's next release date, for scheduling its next crawl."""
    archives = read_input(spark, data_dir, "report_archives")
    return listings.find_next_releases(
        read_pages(spark, data_dir, "listing_pages"), archives
    )


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all links in each fetched article, in document order."""
    links = articles.extract_article_links(read_pages(spark, data_dir, "article_pages"))
    return links.select(*URL_KEY, F.posexplode("links").alias("pos", "href"))


def last_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each article's last spreadsheet link as its workbook attachment."""
    return articles.extract_attachments(
        read_pages(spark, data_dir, "article_pages")
    ).drop("fetched_at")


def article_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's link depth from the listed articles, to find posts that appear in no listing."""
    posts = stage(
        articles.extract_article_links(read_pages(spark, data_dir, "article_pages"))
    )
    node_id = F.struct(*URL_KEY)
    nodes = posts.select(
        node_id.alias("node"),
        articles.select_attachment_url("links").isNotNull().alias("has_workbook"),
    )
    seeds = (
        listing_links(spark, data_dir)
        .withColumnRenamed("href", "url")
        .select(node_id.alias("node"))
        .distinct()
    )
    links = posts.select(
        node_id.alias("src"),
        "archive_id",
        F.explode(F.array_distinct("links")).alias("url"),
    )
    edges = links.select("src", node_id.alias("dst")).join(
        posts.select(node_id.alias("dst")), "dst", "left_semi"
    )
    depths = graph.hop_distances(
        stage(nodes.select("node").join(seeds, "node", "left_semi")), edges
    )
    return nodes.join(depths, "node", "left").select("node.*", "depth", "has_workbook")


def _explode_listing_entries(
    spark: SparkSession, data_dir: str, array_col: str, output_col: str
) -> DataFrame:
    archives = read_input(spark, data_dir, "report_archives")
    pages = listings.parse_listing_pages(
        read_pages(spark, data_dir, "listing_pages"), archives, [array_col]
    )
    return pages.select(
        "archive_id", "page_no", F.posexplode(array_col).alias("pos", output_col)
    )
