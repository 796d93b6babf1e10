"""Operations on DataFrames with one row per sheet row.

These have ``sheet_idx``, ``sheet_name``, ``row_idx`` and ``cells``; all other columns describe the
workbook. Sheet-level values (such as a table's first and last rows) are computed with a min or max
aggregate and joined back. These aggregates support map-side partial aggregation and are unaffected
by duplicate rows, and no task has to hold an entire workbook.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import cell_at, text_at
from sheetmill.functions.text import KeywordRule, text_key
from sheetmill.operators.relational import alias_columns

ROW_KEY = ("workbook_id", "sheet_idx", "row_idx")
ROWS_PER_BLOCK = 4096
# Number of hash buckets for sheet names. Bounds the size of the broadcast set.
NAME_BUCKETS = 1 << 16


def get_workbook_columns(rows: DataFrame) -> list[str]:
    """Return the columns that describe the workbook rather than the sheet or row."""
    return [
        name
        for name in rows.columns
        if name not in ("sheet_idx", "sheet_name", "row_idx", "cells")
    ]


def explode_non_blank_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-blank cell, replacing ``cells`` with ``col_idx`` and ``cell``."""
    cells = rows.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return cells.filter(F.col("cell").isNotNull()).drop("cells")


def summarize_sheets(
    rows: DataFrame, is_candidate: Column | None = None, /, **aggregates: Column
) -> DataFrame:
    """Return one row per sheet with the value of each aggregate.

    Aggregates such as :func:`first_text_row` may reference ``lead_key``, the text key of column 0, which
    holds titles and markers. If ``is_candidate`` is given, the key is computed only for sheets that satisfy it.
    """
    lead_text = text_at(0)
    keyed_rows = rows.withColumn(
        "lead_key",
        text_key(
            lead_text
            if is_candidate is None
            else F.when(lead_text.isNotNull() & is_candidate, lead_text)
        ),
    )
    return keyed_rows.groupBy(
        *get_workbook_columns(rows), "sheet_idx", "sheet_name"
    ).agg(*alias_columns(**aggregates))


def first_text_row(col_idx: int) -> Column:
    """Build an aggregate for the index of the first row with text in the given column."""
    return F.min(F.when(text_at(col_idx).isNotNull(), F.col("row_idx")))


def first_row_matching(keywords: KeywordRule) -> Column:
    """Build an aggregate for the index of the first row whose text in column 0 matches the keyword rule."""
    return F.min(F.when(keywords.matches("lead_key"), F.col("row_idx")))


def last_row_above_footer(footer_rows: int) -> Column:
    """Build an aggregate for the index of the last row above the footer, regardless of the footer's contents."""
    return F.max("row_idx") - footer_rows


def last_non_blank_row(col_indexes: Sequence[int]) -> Column:
    """Build an aggregate for the index of the last row with a non-blank cell in any of the given columns."""
    return F.max(
        F.when(
            F.coalesce(
                *(cell_at(col_idx)["kind"] for col_idx in col_indexes)
            ).isNotNull(),
            F.col("row_idx"),
        )
    )


def last_text(col_idx: int) -> Column:
    """Build an aggregate for the last non-null text in the given column."""
    text = text_at(col_idx)
    return F.max_by(text, F.when(text.isNotNull(), F.col("row_idx")))


def filter_rows_in_spans(
    rows: DataFrame, spans: DataFrame, key_cols: Sequence[str] = ("workbook_id",)
) -> DataFrame:
    """Return the rows from each span's ``first_row`` through its ``last_row``, with a zero-based ``row_pos``.

    A span identifies its sheet by the workbook's ``key_cols`` and ``sheet_idx``; all span columns are retained.
    Sheets whose name hash bucket matches no span's ``sheet_name`` are dropped before the shuffle. The join key
    includes the row block, which avoids skew by spreading a very long sheet over many tasks.
    """

    def block_index(row_col: str) -> Column:
        return F.floor(F.col(row_col) / ROWS_PER_BLOCK)

    first_row = F.col("first_row")
    last_row = F.col("last_row")
    row_idx = F.col("row_idx")
    blocks = F.sequence(block_index("first_row"), block_index("last_row"))
    name_bucket = F.pmod(F.hash("sheet_name"), NAME_BUCKETS)
    span_name_buckets = F.broadcast(
        spans.select(name_bucket.alias("name_bucket")).distinct()
    )
    return (
        rows.withColumn("name_bucket", name_bucket)
        .join(span_name_buckets, "name_bucket", "left_semi")
        .select(
            *key_cols,
            "sheet_idx",
            block_index("row_idx").alias("block"),
            "row_idx",
            "cells",
        )
        .join(
            spans.filter(first_row <= last_row).withColumn("block", F.explode(blocks)),
            [*key_cols, "sheet_idx", "block"],
        )
        .filter(row_idx.between(first_row, last_row))
        .withColumn("row_pos", row_idx - first_row)
    )
