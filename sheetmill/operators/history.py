"""Build a version history with validity intervals (SCD Type 2) from successive observations of a figure.

An observation has a ``value``, ``loaded_at`` and ``workbook_id``. It starts a new version if it is the
figure's first observation or its value differs from the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.operators.relational import with_range_blocks, alias_columns
from sheetmill.schemas import EDITION_ORDER
from sheetmill.scratch import stage


def versions(observations: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per version, numbered from 1. Scales to any number of observations per figure.

    History is built independently for each block and then merged. If a block's first value equals the
    previous block's last value, it extends that version instead of starting a new one.
    """
    block_key = [*key_cols, "block"]
    version = F.col("version")
    continued = F.col("continued")
    block_history = stage(
        _build_block_history(
            with_range_blocks(observations, [*key_cols, *EDITION_ORDER]), block_key
        )
    )

    block_window = Window.partitionBy(*key_cols).orderBy("block")
    later_blocks_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (F.row_number().over(block_window) > 1) & F.equal_null(
        "first.value", F.lag("last_value").over(block_window)
    )
    first_change = F.when(continued == 1, F.col("first.valid_to")).otherwise(
        F.col("first.valid_from")
    )
    boundary_aggs = alias_columns(
        first=F.min_by(F.struct("value", "valid_from", "valid_to"), version),
        last_value=F.max_by("value", version),
        versions=F.max(version),
    )
    merge_cols = alias_columns(
        shift=F.sum(F.col("versions") - continued).over(block_window)
        - F.col("versions"),
        next_change=F.min(first_change).over(later_blocks_window),
    )
    block_summaries = (
        block_history.groupBy(*block_key)
        .agg(*boundary_aggs)
        .withColumn("continued", is_continuation.cast("int"))
    )
    return (
        block_history.join(
            block_summaries.select(*block_key, continued, *merge_cols), block_key
        )
        .filter(version > continued)
        .withColumn("version", (version + F.col("shift")).cast("int"))
        .withColumn("valid_to", F.coalesce("valid_to", "next_change"))
        .select(block_history.drop("block").columns)
    )


def _build_block_history(
    observations: DataFrame, block_key: Sequence[str]
) -> DataFrame:
    """Build the version history of each block independently."""
    edition_window = Window.partitionBy(*block_key).orderBy(*EDITION_ORDER)
    row_num = F.row_number().over(edition_window)
    validity_cols = alias_columns(
        valid_from=F.col("loaded_at"), valid_to=F.lead("loaded_at").over(edition_window)
    )
    return (
        observations.withColumn(
            "opens",
            (row_num == 1)
            | ~F.equal_null("value", F.lag("value").over(edition_window)),
        )
        .filter("opens")
        .select(
            *block_key, row_num.alias("version"), "value", "workbook_id", *validity_cols
        )
    )
