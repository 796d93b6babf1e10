"""Helpers for listing page URLs, attachment URLs and bronze storage keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bronze storage keys have the format {BRONZE_PREFIX}{year}/{month}/{file}.
BRONZE_PREFIX = "economic_report_excel_files/"
# Appended to an archive's base URL for every listing page after the first.
PAGE_QUERY_PREFIX = "?paged="
WORKBOOK_EXTENSIONS = (".xls", ".xlsx")

_PERIOD_PATH_PATTERN = "^[^/]*/([0-9]{4})/(0?[1-9]|1[0-2])/"


def page_url(base_url: Column, page_number: Column) -> Column:
    """Build the URL of an archive's listing page."""
    return F.when(page_number == 1, base_url).otherwise(
        F.concat(base_url, F.lit(PAGE_QUERY_PREFIX), page_number.cast("string"))
    )


def parse_page_number(base_url: Column, url: Column) -> Column:
    """Extract the page number from a URL, or return null if :func:`page_url` could not have produced it."""
    page_number = F.regexp_extract(url, r"=([1-9][0-9]{0,8})\z", 1).try_cast("int")
    return F.when(url == base_url, 1).when(
        url == page_url(base_url, page_number), page_number
    )


def is_workbook_link(href: Column) -> Column:
    """Check whether a link ends in a workbook extension. Case-sensitive; query strings are not stripped."""
    return F.greatest(*(href.endswith(extension) for extension in WORKBOOK_EXTENSIONS))


def file_name(path: Column | str) -> Column:
    """Return the part of a URL or storage key after the last slash."""
    return F.substring_index(path, "/", -1)


def bronze_key(year: Column | str, month: Column | str, url: Column | str) -> Column:
    """Build the storage key for a report attachment. The month is not zero-padded."""
    return F.format_string(f"{BRONZE_PREFIX}%d/%d/%s", year, month, file_name(url))


def is_report_file(path: Column) -> Column:
    """Check whether a key refers to a file under ``BRONZE_PREFIX``, excluding directory markers."""
    return path.startswith(BRONZE_PREFIX) & ~path.endswith("/")


def parse_path_period(path: Column | str) -> dict[str, Column]:
    """Extract ``report_year`` and ``report_month`` from a storage key. Both are null if either is invalid."""
    return {
        "report_year": F.regexp_extract(path, _PERIOD_PATH_PATTERN, 1).try_cast("int"),
        "report_month": F.regexp_extract(path, _PERIOD_PATH_PATTERN, 2).try_cast("int"),
    }
