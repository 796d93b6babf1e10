"""Run individual extraction steps in isolation to debug a layout."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.cells import cell_at, number_at, text_at
from sheetmill.functions.periods import month_index, month_of, quarter_of, year_of
from sheetmill.functions.text import KeywordRule, contains_all
from sheetmill.layouts import catalog
from sheetmill.layouts.datasets import GDP, SILVER_LAYOUTS, TRADE
from sheetmill.layouts.spec import (
    MONTH,
    QUARTER,
    YEAR,
    AfterMarkerAnchor,
    FirstTextAnchor,
    Layout,
    layout_for_report,
)
from sheetmill.operators import grid
from sheetmill.operators.extraction import Extraction
from sheetmill.operators.relational import alias_columns
from sheetmill.plans.sheets.explore import MEASURE_COLS
from sheetmill.schemas import REPORT_PERIOD, WORKBOOK_COLUMNS
from sheetmill.scratch import stage
from sheetmill.sources.inputs import read_sheets

MarkerMatch = Literal["contains", "equals"]


def quarter_end_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarter-end workbooks, the only ones with GDP and investment data."""
    return _read_distinct_workbooks(spark, data_dir).filter(
        catalog.QUARTER_ENDS.condition
    )


def quarter_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting quarter to each quarter-end workbook."""
    return quarter_end_filter(spark, data_dir).withColumn(
        "quarter", quarter_of(month_index(*REPORT_PERIOD))
    )


def previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periods one month, one quarter and one year before each workbook's report period."""
    period = month_index(*REPORT_PERIOD) - F.col("months_back")
    workbook_offsets = _read_distinct_workbooks(spark, data_dir).withColumn(
        "months_back", F.explode(F.lit([MONTH, QUARTER, YEAR]))
    )
    return workbook_offsets.withColumns(
        {
            "year": year_of(period),
            "quarter": quarter_of(period),
            "month": month_of(period),
        }
    )


def gdp_layout_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the GDP layout for each quarter-end workbook."""
    return quarter_end_filter(spark, data_dir).withColumn(
        "layout", layout_for_report(GDP.layouts)
    )


def trade_layout_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the trade layout for each workbook."""
    return _read_distinct_workbooks(spark, data_dir).withColumn(
        "layout", layout_for_report(TRADE.layouts)
    )


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each measure column of every detected table to the period it covers."""
    return Extraction(read_sheets(spark, data_dir), SILVER_LAYOUTS).column_periods()


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every distinct sheet name against each name rule to reveal false positives."""
    sheet_names = read_sheets(spark, data_dir).select("sheet_name").distinct()
    return sheet_names.withColumns(
        {f"is_{name}": rule.is_met() for name, rule in catalog.SHEETS_BY_NAME.items()}
    )


def cell_kind(spark: SparkSession, data_dir: str, *, col: int = 1) -> DataFrame:
    """Flag whether each cell in a column is blank or contains text, which indicates a label."""
    cell = cell_at(col)
    cell_type_cols = alias_columns(
        kind=cell["kind"], is_text=text_at(col).isNotNull(), is_blank=cell.isNull()
    )
    return (
        read_sheets(spark, data_dir).select(*grid.ROW_KEY, *cell_type_cols).distinct()
    )


def select_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    label_col: int = 1,
    cols: Sequence[int] = MEASURE_COLS,
) -> DataFrame:
    """Flatten every row to its label and the figures in the given columns."""
    figure_cols = [number_at(col).alias(f"figure_{col}") for col in cols]
    return (
        read_sheets(spark, data_dir)
        .select(*grid.ROW_KEY, text_at(label_col).alias("label"), *figure_cols)
        .distinct()
    )


def last_text_in_column(
    spark: SparkSession, data_dir: str, *, col: int = 7
) -> DataFrame:
    """Return each sheet's last text value in a column; column 7 contains the unit."""
    sheets = grid.summarize_sheets(
        read_sheets(spark, data_dir), last_text=grid.last_text(col)
    )
    return sheets.select("workbook_id", "sheet_idx", "last_text")


def skip_until_text(spark: SparkSession, data_dir: str, *, col: int = 1) -> DataFrame:
    """Keep each sheet's rows starting at the first row with text in the given column."""
    return _trim_sheet_rows(spark, data_dir, FirstTextAnchor(col).first_row()).drop(
        "row_pos"
    )


def skip_through_marker(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = "mathangchuyeu",
    match: MarkerMatch = "contains",
) -> DataFrame:
    """Keep each sheet's rows after the first row whose text key in column 0 contains or equals the marker."""
    return renumber_rows(spark, data_dir, marker=marker, match=match).drop("row_pos")


def drop_footer(
    spark: SparkSession, data_dir: str, *, footer_rows: int = 1
) -> DataFrame:
    """Drop the last ``footer_rows`` rows of each sheet."""
    return _trim_sheet_rows(spark, data_dir, F.min("row_idx"), footer_rows).drop(
        "row_pos"
    )


def renumber_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = "tongso",
    match: MarkerMatch = "equals",
) -> DataFrame:
    """Assign zero-based positions to the rows after each sheet's marker, including blank rows."""
    marker_rule = {
        "contains": contains_all(marker),
        "equals": KeywordRule(equals=marker),
    }[match]
    return _trim_sheet_rows(spark, data_dir, AfterMarkerAnchor(marker_rule).first_row())


def label_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels of the annual GDP tables, flagging those that fall back to the group column."""
    labelled_rows = _extract_table_rows(spark, data_dir, catalog.GDP_ANNUAL)
    return labelled_rows.select(
        *grid.ROW_KEY, "label", text_at(1).isNull().alias("from_fallback")
    ).distinct()


def relabel_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the import rows that are relabelled based on their label text."""
    return _filter_relabelled_rows(
        _extract_table_rows(spark, data_dir, catalog.TRADE_ONE_MONTH)
    )


def relabel_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the import rows of older workbooks that are relabelled based on their position."""
    return _filter_relabelled_rows(
        _extract_table_rows(spark, data_dir, catalog.TRADE_TWO_MONTH)
    )


def _read_distinct_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(spark, data_dir).select(*WORKBOOK_COLUMNS).distinct()


def _trim_sheet_rows(
    spark: SparkSession, data_dir: str, first_row: Column, footer_rows: int = 0
) -> DataFrame:
    """Drop the footer and the rows before ``first_row``, keeping the input columns so steps can be chained."""
    rows = read_sheets(spark, data_dir)
    spans = stage(
        grid.summarize_sheets(
            rows, first_row=first_row, last_row=grid.last_row_above_footer(footer_rows)
        )
    )
    trimmed_rows = grid.filter_rows_in_spans(rows, spans).select(
        *rows.columns, "block", "row_pos"
    )
    return trimmed_rows.dropDuplicates([*grid.ROW_KEY, "block"]).drop("block")


def _extract_table_rows(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout]
) -> DataFrame:
    return Extraction(read_sheets(spark, data_dir), layouts).labelled_rows()


def _filter_relabelled_rows(labelled_rows: DataFrame) -> DataFrame:
    relabelled_rows = labelled_rows.filter(~F.equal_null("printed_label", "label"))
    return relabelled_rows.select(
        *grid.ROW_KEY, "row_pos", "printed_label", "label"
    ).distinct()
