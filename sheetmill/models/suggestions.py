"""Use predicted topics to suggest sheets for tables whose keyword rules match no sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.text import KeywordRule
from sheetmill.layouts.spec import Layout, SheetRule
from sheetmill.operators import grid
from sheetmill.operators.relational import alias_columns
from sheetmill.schemas import WORKBOOK_COLUMNS
from sheetmill.scratch import stage


def suggest_sheets(
    rows: DataFrame, layouts: Sequence[Layout], topics: DataFrame
) -> DataFrame:
    """Suggest one sheet, if available, for each unmatched layout that covers a workbook's period.

    ``topics`` holds each sheet's predicted ``item`` and its ``confidence``. Sheets that already match a
    rule, or contain a keyword the rule excludes, are not suggested. If an item is missing several sheets
    (e.g. GDP with its two price bases), the highest-confidence candidates are assigned in workbook order.
    """
    layout_checks = F.array(
        *(
            _probe_layout(layout_idx, layout)
            for layout_idx, layout in enumerate(layouts)
        )
    )
    sheets = grid.summarize_sheets(rows, tests=layout_checks).withColumn(
        "taken", F.array_contains("tests.met", True)
    )
    check_results = stage(
        sheets.select(
            *WORKBOOK_COLUMNS, "sheet_idx", "taken", F.inline("tests")
        ).filter("due")
    )

    expected = check_results.groupBy(
        *WORKBOOK_COLUMNS, "item", "table", "layout", "series"
    ).agg(F.bool_or("met").alias("met"))
    sorted_tables = F.sort_array(F.collect_list(F.struct("table", "layout", "series")))
    missing = (
        expected.filter(~F.col("met"))
        .groupBy(*WORKBOOK_COLUMNS, "item")
        .agg(sorted_tables.alias("wanted"))
    )
    candidates = (
        check_results.filter(F.col("allowed") & ~F.col("taken"))
        .select("workbook_id", "sheet_idx", "item")
        .distinct()
    )

    item_window = Window.partitionBy("workbook_id", "item")
    return (
        candidates.join(topics, candidates.columns)
        .join(missing, ["workbook_id", "item"])
        .withColumn(
            "place",
            F.row_number().over(
                item_window.orderBy(F.desc("confidence"), F.desc("sheet_idx"))
            ),
        )
        .filter(F.col("place") <= F.size("wanted"))
        .withColumn(
            "need",
            F.element_at(
                "wanted", F.row_number().over(item_window.orderBy("sheet_idx"))
            ),
        )
        .select(
            *WORKBOOK_COLUMNS,
            "item",
            "need.layout",
            "need.series",
            "sheet_idx",
            "confidence"
        )
    )


def _probe_layout(layout_idx: int, layout: Layout) -> Column:
    """Build per-sheet flags for whether the layout covers the workbook and its rule matches or allows the sheet."""
    rule = layout.sheet
    covers_report = layout.covers_report()
    exclusions = SheetRule(
        rule.tests, KeywordRule(none_of=rule.keywords.none_of), rule.take_last
    )
    series = "+".join(dict.fromkeys(reading.series for reading in layout.readings))
    id_cols = alias_columns(
        table=F.lit(layout_idx),
        item=F.lit(layout.item),
        layout=F.lit(layout.name),
        series=F.lit(series),
    )
    is_allowed = exclusions.is_met() if rule.keywords.none_of else F.lit(True)
    return F.struct(
        *id_cols,
        *alias_columns(
            due=covers_report, met=covers_report & rule.is_met(), allowed=is_allowed
        )
    )
