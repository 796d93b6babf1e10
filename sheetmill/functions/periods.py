"""Calendar arithmetic on (year, month) pairs, and parsing of report periods from titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.text import text_key

# The text key of "Báo cáo tình hình kinh tế - xã hội", the socio-economic report.
REPORT_TITLE_KEY = "baocaotinhhinhkinhtexahoi"

# Tokens that identify each month in a title: its number, its spelled-out forms, and the quarter it ends.
MONTH_TOKENS = {
    1: ("1", "một"),
    2: ("2", "hai"),
    3: ("3", "ba", "quý i"),
    4: ("4", "bốn", "tư"),
    5: ("5", "năm"),
    6: ("6", "sáu", "quý ii"),
    7: ("7", "bảy"),
    8: ("8", "tám"),
    9: ("9", "chín", "quý iii"),
    10: ("10", "mười"),
    11: ("11", "mười một"),
    12: ("12", "mười hai", "quý iv"),
}
_YEAR_SUFFIX_LENGTH = len("năm 2025")
_MONTH_YEAR_PATTERN = r"(?iu)th[aá]\p{M}*ng\s*(0?[1-9]|1[0-2])/([0-9]{4})"

# Every heading that specifies a period contains this separator.
MONTH_YEAR_SEPARATOR = "/"


def is_report_title(title: Column | str) -> Column:
    """Check whether a post title identifies a report, ignoring case, accents and punctuation."""
    return text_key(title).contains(REPORT_TITLE_KEY)


def title_year(title: Column | str) -> Column:
    """Parse the year from a title's last four characters, or return null if they are not all digits."""
    return F.regexp_extract(title, r"([0-9]{4})\z", 1).try_cast("int")


def title_month(title: Column | str) -> Column:
    """Return the latest month mentioned before a title's 'năm YYYY' suffix, or null if there is none.

    Later months take precedence because longer tokens contain shorter ones: 'quý iii' also matches 'quý i'.
    """

    def mentions_month(month: int) -> Column:
        return F.rlike(
            title,
            F.lit(
                f"(?isu)(?:{'|'.join(MONTH_TOKENS[month])}).{{{_YEAR_SUFFIX_LENGTH}}}"
            ),
        )

    return F.coalesce(
        *(F.when(mentions_month(month), month) for month in reversed(MONTH_TOKENS))
    )


def parse_heading_period(text: Column) -> Column:
    """Parse a heading such as 'Ước tháng 3/2025' into a month index, or return null if it has no period."""
    month, year = (
        F.regexp_extract(text, _MONTH_YEAR_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return year * 12 + month - 1


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Return the number of months since January of year 0, so period offsets are plain integer arithmetic."""
    return F.col(year_col) * 12 + F.col(month_col) - 1


def year_of(index: Column) -> Column:
    """Return the year of a month index."""
    return F.floor(index / 12).cast("int")


def month_of(index: Column) -> Column:
    """Return the month of a month index, from 1 to 12."""
    return (F.pmod(index, 12) + 1).cast("int")


def quarter_of(index: Column) -> Column:
    """Return the calendar quarter of a month index, from 1 to 4."""
    return F.ceil(month_of(index) / 3).cast("int")
