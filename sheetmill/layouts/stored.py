"""Validate user-defined layouts stored in a table and convert them to ``Layout`` objects."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sheetmill.functions.text import contains_all
from sheetmill.layouts.spec import (
    AfterMarkerAnchor,
    FirstTextAnchor,
    Layout,
    Periods,
    Measure,
    SheetRule,
)
from sheetmill.sources.xlsx import MAX_COLS

_REQUIRED_COLUMNS = (
    "layout",
    "first_period",
    "title_keys",
    "take_last",
    "footer_rows",
    "label_col",
    "measures",
)


def validate_layouts(layouts_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each layout's first validation error, or null if the layout is valid."""

    def is_valid_col_idx(col_idx: Column) -> Column:
        return col_idx.isNotNull() & col_idx.between(0, MAX_COLS - 1)

    distinct_names = F.array_distinct(F.array_compact("measures.name"))
    validation_error = (
        F.when(
            F.greatest(*map(F.isnull, _REQUIRED_COLUMNS)) | (F.col("layout") == ""),
            "a required field is missing",
        )
        .when(
            F.col("last_period") < F.col("first_period"),
            "last_period lies before first_period",
        )
        .when(F.exists("title_keys", F.isnull), "a title key is null")
        .when(F.col("footer_rows") < 0, "footer_rows is negative")
        .when(
            ~is_valid_col_idx(F.col("label_col"))
            | ~F.forall("measures.col", is_valid_col_idx),
            "a column is outside the sheet",
        )
        .when(F.size("measures") == 0, "there is no measure")
        .when(
            F.size(distinct_names) < F.size("measures"),
            "the measures need distinct names",
        )
    )
    return layouts_df.withColumn("problem", validation_error)


def collect_valid_layouts(layouts_df: DataFrame) -> Iterator[Layout]:
    """Collect the valid layouts to the driver. The table is configuration and does not grow with the data."""
    return map(
        _to_layout,
        validate_layouts(layouts_df).filter(F.isnull("problem")).toLocalIterator(),
    )


def _to_layout(row: Row) -> Layout:
    return Layout(
        name=row.layout,
        item=row.layout,
        periods=(Periods(row.first_period, row.last_period),),
        sheet=SheetRule("title", contains_all(*row.title_keys), row.take_last),
        start=(
            FirstTextAnchor(row.label_col)
            if row.start_marker is None
            else AfterMarkerAnchor(contains_all(row.start_marker))
        ),
        readings=tuple(Measure(measure.name, measure.col) for measure in row.measures),
        footer_rows=row.footer_rows,
        label_col=row.label_col,
    )
