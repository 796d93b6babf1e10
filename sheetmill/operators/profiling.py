"""Search and profile cells across all sheets to help with writing layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.cells import cell_at, parse_cell_number, text_at, text_of
from sheetmill.functions.text import KeywordRule, text_key
from sheetmill.operators.grid import ROW_KEY, explode_non_blank_cells
from sheetmill.operators.relational import alias_columns, with_text_key

CELL_KEY = (*ROW_KEY, "col_idx")
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def text_cells(rows: DataFrame) -> DataFrame:
    """Return the coordinates and ``cell_text`` of each text cell. Input rows are not deduplicated."""
    cells = explode_non_blank_cells(rows).select(
        *CELL_KEY, text_of(F.col("cell")).alias("cell_text")
    )
    return cells.filter(F.isnotnull("cell_text"))


def build_text_dictionary(rows: DataFrame) -> DataFrame:
    """Return each distinct cell text with its normalized keys and cell count. Keys are computed once per text."""
    counts = (
        text_cells(rows)
        .distinct()
        .groupBy("cell_text")
        .agg(F.count("*").alias("cell_count"))
    )
    key_cols = alias_columns(
        text_key=text_key("cell_text"), strict_key=text_key("cell_text", fold_d=False)
    )
    return counts.select("cell_text", *key_cols, "cell_count")


def search(rows: DataFrame, rules: Mapping[str, KeywordRule]) -> DataFrame:
    """Return one row per text cell and ``rule`` that matches its normalized key. Only matches are shuffled."""
    matched_rules = F.array(
        *(F.when(rule.matches("key"), name) for name, rule in rules.items())
    )
    return (
        text_cells(rows)
        .withColumn("key", text_key("cell_text"))
        .select(F.explode(matched_rules).alias("rule"), *CELL_KEY, "cell_text")
        .filter(F.isnotnull("rule"))
        .distinct()
    )


def measures(rows: DataFrame, col_indices: Sequence[int]) -> DataFrame:
    """Return the ``kind`` and exact ``value`` of each non-blank cell in the given columns."""
    cell = cell_at(F.col("col_idx"))
    cells = rows.withColumn("col_idx", F.explode(F.lit(list(col_indices)))).filter(
        cell.isNotNull()
    )
    return cells.select(
        *CELL_KEY, *alias_columns(kind=cell["kind"], value=parse_cell_number(cell))
    ).distinct()


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute column statistics per year and normalized sheet name.

    Cells are counted in 64-bit bitmaps, with one bit per row. Duplicate rows set the same bit, so
    the counts are exact even though only bitmaps are shuffled, not individual cells.
    """
    kind = F.col("cell.kind")
    row_idx = F.col("row_idx")
    kind_predicates = {
        "text_cells": kind == "text",
        "number_cells": kind == "number",
        "other_cells": ~kind.isin("text", "number") | kind.isNull(),
    }
    row_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(row_idx, 64))
    bitmaps = (
        explode_non_blank_cells(rows)
        .groupBy(
            "report_year",
            "sheet_name",
            "workbook_id",
            "sheet_idx",
            "col_idx",
            F.floor(row_idx / 64),
        )
        .agg(
            *(
                F.bit_or(F.when(is_kind, row_bit).otherwise(0)).alias(name)
                for name, is_kind in kind_predicates.items()
            ),
            F.min(F.when(kind == "number", row_idx)).alias("first_number_row"),
            F.max(F.length(text_of(F.col("cell")))).alias("longest_text"),
        )
    )
    return bitmaps.groupBy(
        "report_year", text_key("sheet_name").alias("sheet_key"), "col_idx"
    ).agg(
        F.count_distinct("workbook_id", "sheet_idx").alias("sheets"),
        *(F.sum(F.bit_count(name)).alias(name) for name in kind_predicates),
        *alias_columns(
            first_number_row=F.min("first_number_row"),
            longest_text=F.max("longest_text"),
        ),
    )


def estimate_distinct_labels(rows: DataFrame, label_col: int) -> DataFrame:
    """Estimate distinct label and series counts per year, and the cumulative distinct label count.

    Only mergeable HyperLogLog sketches are shuffled, one row per task and year. The window sees one row per year.
    """

    def build_sketch(col: Column | str) -> Column:
        return F.hll_sketch_agg(col, _SKETCH_BITS)

    yearly_sketches = (
        with_text_key(rows.withColumn("label", text_at(label_col)), "label")
        .groupBy("report_year")
        .agg(
            *alias_columns(
                of_labels=build_sketch("label_key"),
                of_series=build_sketch(F.xxhash64("archive_id", "label_key")),
            )
        )
    )
    cumulative_sketch = F.hll_union_agg("of_labels").over(Window.orderBy("report_year"))
    sketches = {
        "labels": "of_labels",
        "series": "of_series",
        "labels_so_far": cumulative_sketch,
    }
    return yearly_sketches.select(
        "report_year",
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
    )


def find_frequent_labels(
    rows: DataFrame, label_col: int, inverse_support: int
) -> DataFrame:
    """Return label keys that account for at least ``1 / inverse_support`` of all occurrences, using exact counts."""
    labels = (
        rows.select(*ROW_KEY, text_at(label_col).alias("label"))
        .filter(F.isnotnull("label"))
        .distinct()
    )
    counts = (
        with_text_key(labels.groupBy("label").count(), "label")
        .groupBy("label_key")
        .agg(F.sum("count").alias("uses"))
    )
    counts_with_total = counts.withColumn(
        "total_uses", counts.agg(F.sum("uses")).scalar()
    )
    return counts_with_total.filter(
        F.col("uses") * inverse_support >= F.col("total_uses")
    )
