"""Backfill the quarterly investment series and validate extracted values against the source sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import number_at, text_at
from sheetmill.functions.text import text_key
from sheetmill.layouts import catalog
from sheetmill.operators import extraction, grid
from sheetmill.operators.relational import (
    get_latest_per_key,
    join_skewed,
    alias_columns,
)
from sheetmill.schemas import EDITION_ORDER

ARCHIVE_QUARTER_KEY = ("archive_id", "year", "quarter")
# Normalized text key for "quý" (quarter).
QUARTER_KEY = "quy"


def backfill_missing_quarters(facts: DataFrame) -> DataFrame:
    """Return the distinct reported rows, plus restated rows for quarters with no reported data."""
    reported = facts.filter(F.col("vintage") == "reported")
    reported_quarters = reported.select(*ARCHIVE_QUARTER_KEY).distinct()
    backfill = join_skewed(
        facts.filter(F.col("vintage") == "restated"),
        reported_quarters,
        ARCHIVE_QUARTER_KEY,
        "left_anti",
    )
    return reported.unionByName(backfill).distinct()


def compute_quarterly_totals(facts: DataFrame) -> DataFrame:
    """Compute each quarter's investment total from a single workbook.

    Use the latest edition of the quarter's own report, falling back to the next report's restated values.
    """
    totals = (
        facts.drop("investment_type")
        .distinct()
        .groupBy(
            *ARCHIVE_QUARTER_KEY,
            *EDITION_ORDER,
            (F.col("vintage") == "restated").alias("investment_filled")
        )
        .agg(F.sum("value").alias("investment"))
    )
    preferred_totals = get_latest_per_key(
        totals, ARCHIVE_QUARTER_KEY, [~F.col("investment_filled"), *EDITION_ORDER]
    )
    return preferred_totals.select(
        *ARCHIVE_QUARTER_KEY, "investment", "investment_filled"
    )


def check_quarter_headers(rows: DataFrame) -> DataFrame:
    """Check whether the first measure column of each workbook's investment sheet has a quarter header.

    The header spans two rows, e.g. 'Thực hiện' (realised) above 'quý I'. The second row identifies the period.
    """
    sheet_rules = {"investment": catalog.SHEETS_BY_NAME["investment"]}
    sheets = extraction.select_sheets(
        rows, sheet_rules, header_row=grid.first_text_row(3)
    )
    headings = (
        rows.filter(text_at(2).isNotNull() & sheet_rules["investment"].is_met())
        .select(
            "workbook_id",
            "sheet_idx",
            *alias_columns(header_row=F.col("row_idx") - 1, heading=text_at(2))
        )
        .distinct()
    )
    is_quarter = F.when(
        F.isnotnull("header_row"),
        F.coalesce(text_key("heading").contains(QUARTER_KEY), F.lit(False)),
    )
    join_keys = ["workbook_id", "sheet_idx", "header_row"]
    return sheets.join(headings, join_keys, "left").select(
        *join_keys, "heading", is_quarter.alias("is_quarter")
    )


def reconcile_totals(rows: DataFrame, tolerance: float) -> DataFrame:
    """Compare the sum of extracted values with the sheet's printed total, per workbook and vintage."""
    (layout,) = catalog.INVESTMENT_BY_TITLE
    rows = rows.filter(layout.covers_report())
    is_total = catalog.TOTAL_MARKER.matches("lead_key")

    def get_printed_total(col_idx: int) -> Column:
        return F.min_by(
            F.when(is_total, number_at(col_idx)), F.when(is_total, F.col("row_idx"))
        )

    total_exprs = {
        reading.vintage: get_printed_total(reading.value_col)
        for reading in layout.readings
    }
    printed_totals = extraction.select_sheets(
        rows, {layout.item: layout.sheet}, **total_exprs
    )
    difference = F.col("difference")
    status = (
        F.when(difference.isNull(), "unknown")
        .when(F.abs(difference) <= tolerance, "ok")
        .otherwise("mismatch")
    )
    return (
        extraction.extract(rows, [layout])
        .groupBy("workbook_id", "vintage")
        .agg(
            *alias_columns(
                extracted_total=F.sum("value"),
                null_values=F.count_if(F.isnull("value")),
            )
        )
        .join(
            printed_totals.unpivot(
                "workbook_id", list(total_exprs), "vintage", "printed_total"
            ),
            ["workbook_id", "vintage"],
        )
        .withColumn("difference", F.col("extracted_total") - F.col("printed_total"))
        .withColumn("status", status)
    )


def compare_sheet_selection_methods(rows: DataFrame) -> DataFrame:
    """Compare the rows extracted when selecting the sheet by title versus by name, per quarter-end workbook."""
    by_title, by_name = layouts = (
        catalog.INVESTMENT_BY_TITLE + catalog.INVESTMENT_BY_SHEET_NAME
    )
    title_rows = F.col("title_rows")
    name_rows = F.col("name_rows")
    common_rows = F.col("common_rows")
    method = F.col("layout")
    combined_extraction = extraction.Extraction(rows, layouts)
    counts = (
        combined_extraction.facts()
        .groupBy("workbook_id", "vintage", "label", "value")
        .agg(
            *alias_columns(
                title_rows=F.count_if(method == by_title.name),
                name_rows=F.count_if(method == by_name.name),
            )
        )
        .withColumn("common_rows", F.least(title_rows, name_rows))
        .groupBy("workbook_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("title_rows", "name_rows", "common_rows")
            )
        )
    )
    verdict = (
        F.when(title_rows + name_rows == 0, "neither")
        .when(name_rows == 0, "title_only")
        .when(title_rows == 0, "name_only")
        .when((common_rows == title_rows) & (common_rows == name_rows), "same")
        .otherwise("different")
    )
    workbooks = combined_extraction.tables.select("workbook_id").distinct()
    return (
        workbooks.join(counts, "workbook_id", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
