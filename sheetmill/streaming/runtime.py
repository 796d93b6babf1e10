"""Read input tables as streams and run checkpointed streaming queries that write to tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sheetmill.location import Location
from sheetmill.schemas import INPUT_SCHEMAS
from sheetmill.scratch import resolve_output_dir, staging
from sheetmill.session import default_settings, is_local
from sheetmill.sinks.table import Table
from sheetmill.sources.inputs import get_input_path, read_input

DEFAULT_BATCHES = 3
# Limit how much input is reprocessed after a restart, regardless of backlog size.
MAX_BATCH_BYTES = 256 << 30

# Use RocksDB because state without a watermark never expires and can outgrow the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob:
    """A named streaming job, checkpointed under its output directory.

    The job processes all available data and returns, or keeps running if ``trigger_interval`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        out_dir: str | None,
        batches: int,
        trigger_interval: str | None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.out_dir = resolve_output_dir(spark, out_dir, name)
        self.batches = batches
        self.every = trigger_interval

    def input(self, table: str) -> DataFrame:
        """Read an input table as a stream. An ``availableNow`` run uses ``batches`` or more micro-batches.

        A directory is read in place, so files added later are picked up. Spark's file source cannot split
        a single file across batches or detect changes to it, so the new rows of a single-file table are
        first split into landing files under the output directory at each startup.
        """
        source = Location(self.spark, get_input_path(self.data_dir, table))
        if source.is_file():
            source = Location(self.spark, self._land_new_rows(table))
        batch_bytes = (
            MAX_BATCH_BYTES if self.every else source.size() // self.batches + 1
        )
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", min(batch_bytes, MAX_BATCH_BYTES)
        )
        return reader.schema(INPUT_SCHEMAS[table]).parquet(source.uri)

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows and its ID to ``process_batch``, which must be idempotent."""
        self._run(stream.writeStream.outputMode("update").foreachBatch(process_batch))

    def upsert(
        self, aggregates: DataFrame, key_cols: Sequence[str], **partition_cols: Column
    ) -> DataFrame:
        """Upsert a streaming aggregate into the job's table. ``partition_cols`` must be derived from the key.

        The table is bucketed by the last key column, which should have low cardinality within a batch.
        """
        output = aggregates.withColumns(partition_cols)
        table = Table(
            self.spark,
            f"{self.out_dir}/{self.name}",
            output.schema,
            list(partition_cols),
            key_cols[-1:],
        )
        self.for_each_batch(output, lambda updates, _: table.replace(updates, key_cols))
        return table.read().drop(*partition_cols)

    def append(self, stream: DataFrame) -> DataFrame:
        """Append a stream to the job's table, using Spark's file sink for exactly-once semantics."""
        path = f"{self.out_dir}/{self.name}"
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def _land_new_rows(self, table: str) -> str:
        input_rows = read_input(self.spark, self.data_dir, table)
        landing = Table(
            self.spark, f"{self.out_dir}/landing/{table}", input_rows.schema
        )
        with staging() as stage:
            new_rows = (
                stage(input_rows.exceptAll(landing.read()))
                if landing.exists()
                else input_rows
            )
            if (count := new_rows.count()) or not landing.exists():
                landing.append(
                    new_rows, maxRecordsPerFile=str(math.ceil(count / self.batches))
                )
        return landing.path

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.out_dir}/checkpoints/{self.name}"
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        sc = self.spark.sparkContext
        # Each partition opens a state store per micro-batch, so the default of 200 is wasteful in local mode.
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
            if is_local(self.spark)
            else {}
        )
        with default_settings(self.spark, STATE_SETTINGS | shuffle_conf):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
