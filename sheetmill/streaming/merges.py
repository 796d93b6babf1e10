"""Sinks that merge streaming micro-batches into a target table.

The table is the only state, so state size is limited only by storage and data may arrive arbitrarily late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions.addresses import parse_path_period
from sheetmill.operators import objects
from sheetmill.operators.relational import alias_columns, filter_by_ids, union_all
from sheetmill.operators.trade import (
    TRADE_MONTH_KEY,
    to_current_figures,
    resolve_fact_precedence,
)
from sheetmill.schemas import FILE_SCHEMA, FILE_KEY, INPUT_SCHEMAS, REPORT_PERIOD
from sheetmill.scratch import staging
from sheetmill.session import run_concurrently
from sheetmill.sinks.bronze import OBJECT_SCHEMA, object_table
from sheetmill.sinks.table import Table


class LatestObjectsSink:
    """Maintain a bronze table of the latest write per key and a small table of write counts per key."""

    def __init__(self, spark: SparkSession, bronze_dir: str):
        self.spark = spark
        objects_schema = f"{OBJECT_SCHEMA}, put_id bigint, stored_at timestamp_ntz"
        self.objects = object_table(spark, f"{bronze_dir}/objects", objects_schema)
        counts_schema = StructType.fromDDL(
            f"{FILE_SCHEMA}, writes bigint, batch_id bigint"
        )
        self.counts = Table(
            spark,
            f"{bronze_dir}/write_counts",
            counts_schema,
            ["report_year"],
            FILE_KEY,
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of writes. Stale writes are counted, but their content is not copied."""
        with staging() as stage:
            incoming = stage(
                objects.get_latest_writes(batch.drop("content"), writes=F.count("*"))
            )
            updates = stage(
                objects.filter_new_writes(
                    incoming, self.objects.matching(incoming, FILE_KEY)
                )
            )
            run_concurrently(
                self.spark,
                partial(self._store, batch, updates),
                partial(self._count, incoming, batch_id),
            )

    def read(self) -> DataFrame:
        """Return all stored objects with their ``writes`` count."""
        return self.objects.read().join(
            self.counts.read().select(*FILE_KEY, "writes"), list(FILE_KEY), "left"
        )

    def _store(self, batch: DataFrame, updates: DataFrame) -> None:
        if not updates.isEmpty():
            writes = filter_by_ids(batch, updates.select("put_id")).dropDuplicates(
                ["put_id"]
            )
            self.objects.replace(
                writes.withColumns(parse_path_period("path") | objects.fingerprint()),
                FILE_KEY,
            )

    def _count(self, incoming: DataFrame, batch_id: int) -> None:
        """Update the write counts. Each row records its last batch ID, so replays are not double-counted."""
        existing = self.counts.matching(incoming, FILE_KEY)
        increments = incoming.join(
            existing.filter(F.col("batch_id") == batch_id), list(FILE_KEY), "left_anti"
        )
        combined = union_all(
            [
                existing,
                increments.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            ]
        )
        agg_exprs = alias_columns(writes=F.sum("writes"), batch_id=F.max("batch_id"))
        self.counts.replace(
            combined.groupBy(*FILE_KEY, *REPORT_PERIOD).agg(*agg_exprs), FILE_KEY
        )


class CurrentTradeSink:
    """Maintain a table of current trade figures, each with the precedence of its source workbook.

    Rows whose labels contain no letters are stored but filtered out on read: a workbook with only such
    rows must still supersede lower-precedence workbooks.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = StructType.fromDDL(
            f"{INPUT_SCHEMAS['trade_facts']}, product_key string"
        )
        self.table = Table(
            spark, f"{out_dir}/trade_current", schema, ("year", "month"), ["archive_id"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a micro-batch into the affected months, resolving conflicts by workbook precedence."""
        candidates = (
            self.table.matching(batch, TRADE_MONTH_KEY)
            .drop("product_key")
            .unionByName(batch)
        )
        self.table.replace(resolve_fact_precedence(candidates), TRADE_MONTH_KEY)

    def read(self) -> DataFrame:
        """Return the current trade figures."""
        return to_current_figures(self.table.read())
