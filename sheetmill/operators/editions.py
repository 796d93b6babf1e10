"""Compare editions of a report, detect drift between reports, and find misdated workbooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.cells import text_of
from sheetmill.functions.periods import (
    parse_heading_period,
    month_index,
    month_of,
    year_of,
)
from sheetmill.functions.text import text_key
from sheetmill.operators.grid import get_workbook_columns
from sheetmill.operators.relational import (
    with_range_blocks,
    get_latest_per_key,
    alias_columns,
    filter_to_latest_workbook,
    with_text_key,
)
from sheetmill.schemas import EDITION_ORDER, REPORT_PERIOD
from sheetmill.scratch import stage

REPORT_KEY = ("archive_id", *REPORT_PERIOD)


def find_reissues(rows: DataFrame) -> DataFrame:
    """Return each workbook after a report's first edition, with its ``previous_workbook_id``.

    Editions are sorted within blocks, and each block's first edition is linked to the last edition of
    the previous block. This avoids sorting a report with many editions in a single task.
    """

    def lag_workbook_id(partition_cols: Sequence[str], *order_cols: str) -> Column:
        return F.lag("workbook_id").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )

    block_key = [*REPORT_KEY, "block"]
    editions = with_range_blocks(
        rows.select(*REPORT_KEY, *EDITION_ORDER).distinct(),
        [*REPORT_KEY, *EDITION_ORDER],
    )
    block_boundaries = get_latest_per_key(editions, block_key, EDITION_ORDER).select(
        *block_key, lag_workbook_id(REPORT_KEY, "block").alias("before")
    )
    return (
        editions.join(block_boundaries, block_key)
        .select(
            "workbook_id",
            F.coalesce(lag_workbook_id(block_key, *EDITION_ORDER), "before").alias(
                "previous_workbook_id"
            ),
        )
        .filter(F.isnotnull("previous_workbook_id"))
    )


def diff_trade_figures(trade: DataFrame, workbook_pairs: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between the two workbooks of each pair."""

    def row_pos_for_side(side: str) -> Column:
        return F.when(F.col("side") == side, F.col("row_pos"))

    workbook_by_side = F.create_map(
        F.lit("old"), "previous_workbook_id", F.lit("new"), "workbook_id"
    )
    figures = with_text_key(
        trade.filter(F.col("vintage") == "reported"), "product"
    ).withColumnRenamed("workbook_id", "of")
    measures = {
        f"{side}_{measure}": F.min_by(measure, row_pos_for_side(side))
        for measure in ("quantity", "value")
        for side in ("old", "new")
    }
    is_unchanged = F.equal_null("old_quantity", "new_quantity") & F.equal_null(
        "old_value", "new_value"
    )
    change_type = (
        F.when(F.isnull("old_row"), "added")
        .when(F.isnull("new_row"), "removed")
        .when(~is_unchanged, "changed")
    )
    group_cols = ["workbook_id", "flow", "product_key", "previous_workbook_id"]
    return (
        figures.join(
            workbook_pairs.select("*", F.explode(workbook_by_side).alias("side", "of")),
            "of",
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                old_row=F.min(row_pos_for_side("old")),
                new_row=F.min(row_pos_for_side("new")),
                **measures,
            )
        )
        .select(*group_cols, change_type.alias("change"), *measures)
        .filter(F.isnotnull("change"))
    )


def find_misfiled_workbooks(rows: DataFrame) -> DataFrame:
    """Return workbooks whose headings give a different month from the one they are filed under.

    Headings include both the report month and earlier comparison months, so the latest one is used.
    """
    heading_period = F.col("printed")
    latest_period_in_row = F.array_max(
        F.transform("cells", lambda cell: parse_heading_period(text_of(cell)))
    )
    period_cols = alias_columns(
        printed_year=year_of(heading_period),
        printed_month=month_of(heading_period),
        months_off=month_index(*REPORT_PERIOD) - heading_period,
    )
    workbooks = rows.groupBy(*get_workbook_columns(rows)).agg(
        F.max(latest_period_in_row).alias("printed")
    )
    return workbooks.select(*get_workbook_columns(rows), *period_cols).filter(
        F.col("months_off") != 0
    )


def detect_sheet_drift(rows: DataFrame, months_apart: int) -> DataFrame:
    """Return sheets added or removed since the report ``months_apart`` months earlier, matched by normalized name."""
    report_key = ["archive_id", "period"]
    period = F.col("period")
    sheet_periods = rows.select(
        "archive_id",
        month_index(*REPORT_PERIOD).alias("period"),
        *EDITION_ORDER,
        "sheet_name",
    )
    sheets = stage(
        sheet_periods.distinct().withColumn("sheet_key", text_key("sheet_name"))
    )

    def flag_presence(df: DataFrame, *key_cols: str) -> DataFrame:
        """Flag whether each key is present in a period (``now``) and in its comparison period (``before``)."""
        return (
            df.withColumn("age", F.explode(F.lit([0, months_apart])))
            .groupBy("archive_id", *key_cols, (period + F.col("age")).alias("period"))
            .agg(
                *alias_columns(
                    now=F.min("age") == 0, before=F.max("age") == months_apart
                )
            )
        )

    output_cols = alias_columns(
        report_year=year_of(period),
        report_month=month_of(period),
        sheet_key=F.col("sheet_key"),
        change=F.when(F.col("now"), "added").otherwise("removed"),
    )
    return (
        flag_presence(
            filter_to_latest_workbook(sheets, report_key, EDITION_ORDER), "sheet_key"
        )
        .filter(F.col("now") != F.col("before"))
        .join(
            flag_presence(sheets).filter(F.col("now") & F.col("before")),
            report_key,
            "left_semi",
        )
        .select("archive_id", *output_cols)
    )
