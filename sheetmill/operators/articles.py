"""Extract links and workbook attachments from fetched articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import markup
from sheetmill.functions.addresses import is_workbook_link
from sheetmill.operators.fetches import get_latest_fetches


def workbook_links(links: Column | str) -> Column:
    """Filter an article's links to those that point to a workbook."""
    return F.filter(links, is_workbook_link)


def select_attachment_url(links: Column | str) -> Column:
    """Return an article's last workbook link, since drafts are listed first, or null if it has none."""
    return F.try_element_at(workbook_links(links), F.lit(-1))


def extract_article_links(fetches: DataFrame) -> DataFrame:
    """Return one row per article with all ``links`` from its latest successful fetch."""
    return get_latest_fetches(fetches, links=markup.links("html"))


def extract_attachments(fetches: DataFrame) -> DataFrame:
    """Return one row per article with its ``workbook_links`` count and ``attachment_url``."""
    return get_latest_fetches(
        fetches.withColumn("links", markup.links("html")),
        workbook_links=F.size(workbook_links("links")).cast("bigint"),
        attachment_url=select_attachment_url("links"),
    )
