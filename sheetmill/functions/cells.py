"""Accessors for the typed cells of a sheet row. Blank cells are null, and every accessor propagates nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.schemas import FIGURE_TYPE

_PLAIN_NUMBER_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
_LOCALIZED_NUMBER_PATTERN = r"^-?([0-9]++|[0-9]{1,3}(\.[0-9]{3})++)(,[0-9]++)?\z"
_FOOTNOTE_MARK_PATTERN = r"\(\*+\) *\z"


def cell_at(col_idx: Column | int) -> Column:
    """Return the cell at an index of the row's ``cells`` array, or null if it is out of bounds."""
    return F.get("cells", col_idx)


def text_of(cell: Column) -> Column:
    """Return the value of a text cell, such as '2018', or null for other cell types, such as the number 2018."""
    return F.when(cell["kind"] == "text", cell["text"])


def text_at(col_idx: Column | int) -> Column:
    """Return the text of the cell at a column index."""
    return text_of(cell_at(col_idx))


def parse_cell_number(cell: Column) -> Column:
    """Return the exact value of a numeric cell, or of a text cell containing a plain decimal number.

    Returns null for dates, booleans, localized strings such as '1.234,5' and values that overflow.
    """
    kind, text = cell["kind"], cell["text"]
    return F.when(kind == "number", cell["num"].try_cast(FIGURE_TYPE)).when(
        (kind == "text") & text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(FIGURE_TYPE)
    )


def parse_localized_number(text: Column) -> Column:
    """Parse a number that may have a decimal comma or a footnote marker, such as '1.234,5' or '12(*)'.

    Dots are treated as thousands separators only if there are several or a decimal comma follows.
    """
    stripped = F.trim(F.regexp_replace(text, _FOOTNOTE_MARK_PATTERN, ""))
    normalized = F.when(stripped.rlike(_PLAIN_NUMBER_PATTERN), stripped).when(
        stripped.rlike(_LOCALIZED_NUMBER_PATTERN), F.translate(stripped, ",.", ".")
    )
    return normalized.try_cast(FIGURE_TYPE)


def number_at(col_idx: Column | int) -> Column:
    """Return the numeric value of the cell at a column index."""
    return parse_cell_number(cell_at(col_idx))
