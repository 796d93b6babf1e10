"""Query the raw object store's write log for current object versions and duplicate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.addresses import is_report_file, parse_path_period
from sheetmill.functions.periods import month_index
from sheetmill.operators.relational import (
    get_earliest_per_key,
    ensure_parallelism,
    get_latest_per_key,
    join_skewed,
    alias_columns,
    filter_by_ids,
)
from sheetmill.schemas import FILE_KEY, REPORT_PERIOD

WRITE_ORDER = ("stored_at", "put_id")


def fingerprint() -> dict[str, Column]:
    """Return ``size`` and ``sha256`` expressions for the ``content`` column."""
    return {
        "size": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }


def get_latest_writes(write_log: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Return the latest write for each object key, with the report period parsed from its path."""
    return get_latest_per_key(
        write_log, FILE_KEY, WRITE_ORDER, **agg_exprs
    ).withColumns(parse_path_period("path"))


def filter_new_writes(listed_writes: DataFrame, known_writes: DataFrame) -> DataFrame:
    """Return the listed writes that are newer than every known write to the same key."""
    same_key = [F.col(f"listed.{name}") == F.col(f"known.{name}") for name in FILE_KEY]
    listed_order, known_order = (
        F.struct(*(f"{side}.{name}" for name in WRITE_ORDER))
        for side in ("listed", "known")
    )
    return listed_writes.alias("listed").join(
        known_writes.alias("known"),
        [*same_key, listed_order <= known_order],
        "left_anti",
    )


def list_files(writes: DataFrame, **derived_cols: Column) -> DataFrame:
    """List the current report files in the store, with ``derived_cols`` in place of their binary content."""
    files = writes.filter(is_report_file(F.col("path")))
    return get_latest_writes(
        files.select(*FILE_KEY, *WRITE_ORDER, *alias_columns(**derived_cols))
    )


def load_files(writes: DataFrame, file_listing: DataFrame | None = None) -> DataFrame:
    """Load the content of the listed files (by default, all current report files), partitioned for decoding.

    The listing is built from metadata columns only, so overwritten versions are never decoded.
    """
    return get_write_contents(
        repartition_for_decoding(writes),
        list_files(writes) if file_listing is None else file_listing,
    )


def get_write_contents(writes: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Return the key, period and ``content`` of the writes whose ``put_id`` is in ``file_listing``."""
    return filter_by_ids(writes, file_listing.select("put_id")).select(
        *FILE_KEY, *alias_columns(**parse_path_period("path")), "content"
    )


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few partitions per core. Decoding costs far more than the shuffle."""
    return ensure_parallelism(df, tasks_per_core=4)


def find_duplicate_files(writes: DataFrame) -> DataFrame:
    """Return files whose content was stored earlier under another key in the same archive, with the original path.

    Files are compared by hash, and each is joined to a single row for its group to avoid a pairwise join.
    """
    dedup_keys = ["archive_id", "size", "sha256"]
    files = list_files(writes, **fingerprint()).filter(F.col("size") > 0)
    files = files.select(
        *dedup_keys, "path", *WRITE_ORDER, month_index(*REPORT_PERIOD).alias("period")
    )
    originals = (
        get_earliest_per_key(files, dedup_keys, WRITE_ORDER, copies=F.count("*"))
        .filter(F.col("copies") > 1)
        .select(
            *dedup_keys,
            F.col("path").alias("original_path"),
            F.col("period").alias("original_period"),
            "copies",
        )
    )
    same_period = F.col("period") == F.col("original_period")
    return (
        join_skewed(files, originals, dedup_keys)
        .filter(F.col("path") != F.col("original_path"))
        .select(*FILE_KEY, "original_path", "copies", same_period.alias("same_period"))
    )
