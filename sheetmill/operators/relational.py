"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.text import has_key, text_key
from sheetmill.scratch import stage

# A hash table of this many 8-byte IDs takes about 100 MB on each executor.
MAX_BROADCAST_IDS = 4_000_000

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_HASHED_ROW = 96

# Roughly the square root of the maximum int, which bounds the window size at both levels of a prefix sum.
POSITIONS_PER_BLOCK = 1 << 15


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **agg_exprs: Column,
) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key, plus any per-key aggregates in ``agg_exprs``.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of skew.
    """
    return _select_one_per_key(F.max_by, df, keys, order_by, agg_exprs)


def get_earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **agg_exprs: Column,
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return the row with the minimum ``order_by`` value."""
    return _select_one_per_key(F.min_by, df, keys, order_by, agg_exprs)


def _select_one_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_exprs: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in agg_exprs
    ]
    selected_row = select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("chosen")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *alias_columns(**agg_exprs))
        .select(*keys, "chosen.*", *agg_exprs)
    )


def join_skewed(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
    an aggregate grouped by the join keys does not. Adding a hash of the keys to the join forces that shuffle.
    """
    df, agg_df = (side.withColumn("key_hash", F.hash(*keys)) for side in (df, agg_df))
    return df.join(agg_df, [*keys, "key_hash"], how).drop("key_hash")


def get_latest_workbooks(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's latest ``workbook_id`` by ``order_by``, after deduplicating to one row per workbook."""
    return get_latest_per_key(
        df.select(*group_cols, *order_by).distinct(), group_cols, order_by
    ).select(*group_cols, "workbook_id")


def filter_to_latest_workbook(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep only the rows from each group's latest workbook by ``order_by``."""
    return df.join(
        get_latest_workbooks(df, group_cols, order_by),
        [*group_cols, "workbook_id"],
        "left_semi",
    )


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    position: str,
    *,
    block_size: int = POSITIONS_PER_BLOCK,
    **exprs: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each named expression in ``exprs``, per group and ordered by ``position``.

    A window over the whole group would put a skewed group in a single task. Instead, rows are summed
    within blocks of positions, and only one total per block goes through the group-level window.
    Positions must be integers that are unique within their group.
    """

    def sum_preceding(
        expr: Column | str, order_by: str, *partition_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(expr).over(window), F.lit(0))

    with_blocks = df.withColumn("block", F.floor(F.col(position) / block_size))
    offsets = (
        with_blocks.groupBy(group_col, "block")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            group_col,
            "block",
            F.struct(
                *(sum_preceding(n, "block", group_col).alias(n) for n in exprs)
            ).alias("offset"),
        )
    )
    prefix_sums = {
        n: F.col("offset")[n] + sum_preceding(expr, position, group_col, "block")
        for n, expr in exprs.items()
    }
    return with_blocks.join(offsets, [group_col, "block"]).select(
        *df.columns, *alias_columns(**prefix_sums)
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` and add the partition ID, which follows that order, as ``block``.

    Boundaries are sampled from the data, so they adapt to its distribution. A window over a skewed
    group can then run per block, followed by a second window over one row per block.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def filter_by_ids(
    df: DataFrame, ids: DataFrame, *, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi-join ``df`` to the single-column DataFrame ``ids``. Intended for rows that are expensive to shuffle.

    The IDs are counted first. Up to ``max_broadcast`` IDs are broadcast to avoid shuffling ``df``;
    larger sets use a shuffle join.
    """
    should_broadcast = ids.count() <= max_broadcast
    return df.join(
        F.broadcast(ids) if should_broadcast else ids, ids.columns, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``lookup_df``, without shuffling ``df``. Use before expensive operations.

    Keys are hashed into ``MAX_BROADCAST_IDS`` buckets, which bounds the broadcast size but allows false positives.
    """
    bucket = F.pmod(F.xxhash64(*keys), MAX_BROADCAST_IDS).alias("slot")
    return (
        df.select("*", bucket)
        .join(F.broadcast(lookup_df.select(bucket).distinct()), "slot", "left_semi")
        .drop("slot")
    )


def fits_broadcast(table: DataFrame, var_length_bytes: Column | int = 0) -> bool:
    """Check whether a table is small enough to broadcast. ``var_length_bytes`` is the per-row size of strings and arrays."""
    (total_bytes,) = table.agg(
        F.sum(F.lit(_BYTES_PER_HASHED_ROW) + var_length_bytes)
    ).first()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    table: DataFrame, var_length_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint if the table passes :func:`fits_broadcast`; otherwise leave it for a shuffle join."""
    return F.broadcast(table) if fits_broadcast(table, var_length_bytes) else table


def ensure_parallelism(df: DataFrame, tasks_per_core: int = 1) -> DataFrame:
    """Repartition a scan that has too few partitions to spread expensive per-row work across the cluster.

    A large table already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() < num_cores * tasks_per_core
        else df
    )


def with_text_key(df: DataFrame, label: str) -> DataFrame:
    """Add the label's normalized text key as ``{label}_key``, dropping rows whose label has no letters."""
    return df.filter(has_key(label)).withColumn(f"{label}_key", text_key(label))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
