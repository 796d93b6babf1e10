"""A plain partitioned Parquet table that supports upserts by key."""

import logging
import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.location import Location, WorkFolder
from sheetmill.operators.relational import join_skewed
from sheetmill.scratch import written
from sheetmill.session import SKEW_SETTINGS, default_settings

log = logging.getLogger(__name__)

# A small write across many partitions is dominated by the cost of opening files, so adaptive
# query execution should not coalesce it into a single task.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}

# Number of buckets per partition in a new table. Defaults to one per _CORES_PER_BUCKET cores.
BUCKETS_SETTING = "spark.sheetmill.table.buckets"
_CORES_PER_BUCKET = 8

# Above this many paths, Spark launches a listing job, which is no faster than listing the whole table.
_MAX_EXPLICIT_PARTITIONS = 32

# Marker files in the table directory: _WRITTEN marks a completed write, and _BUCKETS stores the bucket count.
_WRITTEN, _BUCKETS = "_WRITTEN", "_BUCKETS"

# A journal entry holds the new rows for a set of partitions, plus a marker file listing those partitions.
_JOURNAL_DIR = "_journals"
_READY_MARKER = "FOLDERS"
_DONE_MARKER = "DONE"
_ALL_PARTITIONS = ["*"]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Journal entries created by this run and not yet deleted, keyed by URI.
_own_entries: dict[str, WorkFolder] = {}


@dataclass(frozen=True)
class Table:
    """A single-writer table that any Parquet reader can read.

    Each partition can be split into bucket directories by a hash of ``bucket_by``, so replacing a row
    rewrites one bucket rather than the whole partition. Writes are rebalanced by partition directory:
    a small one gets a single file, and a skewed one is split across as many tasks as its size requires.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    min_buckets: int = 1

    def exists(self) -> bool:
        """Return whether any write to the table has been started."""
        return self._root.exists() or bool(self._unfinished())

    def read(self) -> DataFrame:
        """Read the table as if any interrupted rewrite had completed. The result is empty if it was never written."""
        stored_df = (
            self._scan(self.path)
            if self._root.exists()
            else self._filed(self._no_rows())
        )
        return self._with_unfinished(stored_df).select(self.schema.names)

    def matching(self, keys: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``keys``, scanning only the partitions for those keys."""
        if not self.exists():
            return self._no_rows()
        return join_skewed(
            self._read_folders(self._folders_of(keys)),
            self._distinct(keys, on),
            on,
            "left_semi",
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, unless a write to it has already completed."""
        if not (
            any((self._root / marker).exists() for marker in (_WRITTEN, "_SUCCESS"))
            or self._unfinished()
        ):
            self.overwrite(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing data is untouched until all new rows are in the journal."""
        if not self.exists():
            self.append(df)
            return
        with self._new_entry() as entry:
            written(df.select(self.schema.names), f"{entry.uri}/rows/new")
            (entry / _READY_MARKER).create("\n".join(_ALL_PARTITIONS))
            self._rewrite(entry)

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.overwrite(self._no_rows())

    def append(self, df: DataFrame, **options: str) -> None:
        """Append ``df``, creating the table if it is missing. ``options`` are passed to Spark's Parquet writer."""
        with self._recovered():
            self._record_buckets()
            self._write(df, "append", **options)

    def replace(
        self, df: DataFrame, on: Sequence[str], keys: DataFrame | None = None
    ) -> None:
        """Upsert: delete the stored rows that match ``keys`` in the ``on`` columns, and insert ``df``.

        ``keys`` defaults to the keys of ``df``, and only in that case may ``df`` be derived from this table.
        ``keys`` must include the partition and bucket columns, which must be determined by the key. Only
        partitions with deleted rows are rewritten; all others are appended to.

        Spark overwrites a partition with a non-atomic delete and rename, so a failure in between would
        lose rows that should be retained. The new data is therefore written to a journal first, and the next
        call completes any interrupted rewrite. The call is idempotent, even after an interruption.
        """
        if not self.exists():
            self.append(df)
            return

        with self._new_entry() as entry:
            df = unjournaled_df = df.select(self.schema.names)
            if keys is None:
                # The rows are used several times, so materialize them once, directly in the journal.
                df = keys = written(df, f"{entry.uri}/rows/new")
                unjournaled_df = self._no_rows()
            partitions = self._folders_of(self.matching(keys, on))
            is_affected = self._is_in(partitions)
            if partitions:
                retained_df = join_skewed(
                    self._read_folders(partitions),
                    self._distinct(keys, on),
                    on,
                    "left_anti",
                )
                inserts_df = (
                    self._filed(unjournaled_df)
                    .filter(is_affected)
                    .select(self.schema.names)
                )
                retained_df.unionByName(inserts_df).write.parquet(
                    f"{entry.uri}/rows/rest"
                )
                (entry / _READY_MARKER).create("\n".join(partitions))
                self._rewrite(entry)
            self.append(self._filed(df).filter(~is_affected))

    @contextmanager
    def _new_entry(self) -> Iterator[WorkFolder]:
        with self._recovered():
            entry = WorkFolder(self.spark, self._journal.uri, "rewrite")
            _own_entries[entry.uri] = entry
            yield entry
            _remove_journal_entry(entry)

    @contextmanager
    def _recovered(self) -> Iterator[None]:
        """Replay pending journal entries before a write. Cleanup is deferred because the write may read from them."""
        pending_entries = self._unfinished()
        for entry in pending_entries:
            self._rewrite(entry)
        yield
        for entry in pending_entries:
            _remove_journal_entry(entry)

    def _rewrite(self, entry: Location) -> None:
        partitions, journal_df = self._planned_rewrite(entry)
        if partitions == _ALL_PARTITIONS:
            self._write(journal_df, "overwrite", partitionOverwriteMode="static")
            self._record_buckets()
        else:
            self._write(journal_df, "overwrite", partitionOverwriteMode="dynamic")
            # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
            for empty_partition in set(partitions) - set(self._folders_of(journal_df)):
                self._no_rows().drop(*self.partition_by).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{empty_partition}")
        # Mark the entry done with a single rename, since a partially deleted entry must never be replayed.
        (entry / _READY_MARKER).rename(entry / _DONE_MARKER)

    def _unfinished(self) -> list[Location]:
        return [
            entry
            for entry in self._journal.children()
            if (entry / _READY_MARKER).exists()
        ]

    def _with_unfinished(self, df: DataFrame) -> DataFrame:
        for entry in self._unfinished():
            partitions, journal_df = self._planned_rewrite(entry)
            df = (
                journal_df
                if partitions == _ALL_PARTITIONS
                else df.filter(~self._is_in(partitions)).unionByName(journal_df)
            )
        return df

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        """Read the given partitions, using explicit paths when there are few to avoid listing the whole table."""
        root = self._root
        locations = (
            [root / partition for partition in partitions]
            if len(partitions) <= _MAX_EXPLICIT_PARTITIONS
            else [root]
        )
        paths = [location.uri for location in locations if location.exists()]
        stored_df = self._scan(*paths) if paths else self._filed(self._no_rows())
        return (
            self._with_unfinished(stored_df)
            .filter(self._is_in(partitions))
            .select(self.schema.names)
        )

    def _planned_rewrite(self, entry: Location) -> tuple[list[str], DataFrame]:
        partitions = (entry / _READY_MARKER).read_text().splitlines()
        journal_df = self.spark.read.schema(self.schema).parquet(
            f"{entry.uri}/rows", recursiveFileLookup=True
        )
        return partitions, self._filed(journal_df).filter(self._is_in(partitions))

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = self._filed(df.select(self.schema.names))
        if self._levels:
            df = df.hint("rebalance", *self._levels)
        # A unique attempt ID prevents this write from committing task files left behind by a killed write.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        with default_settings(
            df.sparkSession, SKEW_SETTINGS | (WRITE_SETTINGS if self._levels else {})
        ):
            df.write.mode(mode).options(**options).partitionBy(*self._levels).parquet(
                self.path
            )
        self._mark(_WRITTEN)

    def _record_buckets(self) -> None:
        if self.bucket_by:
            self._mark(_BUCKETS, str(self._buckets))

    def _mark(self, name: str, text: str = "") -> None:
        if not (marker := self._root / name).exists():
            marker.create(text)

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of ``df``. The result is bounded by the number of periods and buckets."""
        partitions_df = (
            self._filed(df).select(*self._levels).distinct().select(self._folder)
        )
        return [partition for (partition,) in partitions_df.collect()]

    def _filed(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` partition column if the table is bucketed."""
        if not self.bucket_by:
            return df
        return df.withColumn(
            "bucket",
            F.pmod(F.xxhash64(*self._typed(self.bucket_by)), self._buckets).cast("int"),
        )

    def _distinct(self, keys: DataFrame, on: Sequence[str]) -> DataFrame:
        return keys.select(self._typed(on)).distinct()

    def _typed(self, col_names: Sequence[str]) -> list[Column]:
        return [F.col(name).cast(self.schema[name].dataType) for name in col_names]

    def _scan(self, *paths: str) -> DataFrame:
        schema = (
            StructType([*self.schema]).add("bucket", "integer")
            if self.bucket_by
            else self.schema
        )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
        )

    def _is_in(self, partitions: list[str]) -> Column:
        return (
            F.lit(True)
            if partitions == _ALL_PARTITIONS
            else self._folder.isin(partitions)
        )

    @cached_property
    def _buckets(self) -> int:
        if (marker := self._root / _BUCKETS).exists():
            return int(marker.read_text())
        default_buckets = max(
            self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET,
            self.min_buckets,
        )
        return int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _journal(self) -> Location:
        """The journal directory, kept outside the table because Spark clears a directory when overwriting it."""
        parent, _, name = self.path.rpartition("/")
        return Location(self.spark, f"{parent or '.'}/{_JOURNAL_DIR}/{name}")

    @property
    def _levels(self) -> list[str]:
        return (
            [*self.partition_by, "bucket"] if self.bucket_by else [*self.partition_by]
        )

    @property
    def _folder(self) -> Column:
        """An expression for a row's partition path, including any bucket. Filtering on it enables partition pruning."""

        def build_path_segment(name: str) -> Column:
            return F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )

        return F.concat_ws("/", *map(build_path_segment, self._levels))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads from it."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.overwrite(df)
    return table.read()


def _remove_journal_entry(entry: Location) -> None:
    """Delete a completed journal entry if this run created it; otherwise only log a warning."""
    if own_entry := _own_entries.pop(entry.uri, None):
        own_entry.remove()
    else:
        log.warning(
            "finished the rewrite of a stopped run; %s can be deleted", entry.uri
        )
