"""Tests that decoder memory stays bounded regardless of the number of files per task, using synthetic files."""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from sheetmill.plans.lake import bronze
from sheetmill.sources import workbooks
from tests.support.builders import KEY_PREFIX

MB = 1 << 20


@pytest.fixture
def large_files(spark):
    """Return forty 1 MB files in a single partition."""
    path = F.concat(F.lit(KEY_PREFIX), "id")
    content = F.rpad(F.col("id").cast("string"), MB, "x").cast("binary")
    return spark.range(40, numPartitions=1).withColumns(
        {"archive_id": F.lit(1), "path": path, "content": content}
    )


def test_files_are_copied_from_batch_one_at_a_time(large_files, monkeypatch):
    batches = large_files.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(type(large_files), "mapInArrow", lambda df, func, schema: func)
    decode_batches = workbooks.inspect_workbooks(large_files)
    tracemalloc.start()
    try:
        assert sum(map(len, decode_batches(batches))) == 40
        assert tracemalloc.get_traced_memory()[1] < 8 * MB
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "job",
    [
        bronze.sheet_at_index,
        bronze.reject_log,
        bronze.sheet_catalog,
        bronze.workbook_scan,
    ],
)
def test_decoder_input_batch_size_is_bounded(spark, large_files, monkeypatch, job):
    file_count = spark.sparkContext.accumulator(0)
    oversized_batch_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(large_files).mapInArrow

    def record_batch_metrics(batch):
        file_count.add(len(batch))
        oversized_batch_count.add(int(batch.nbytes > 10 * MB))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_metrics, batches)), schema
        )

    monkeypatch.setattr(type(large_files), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(bronze, "_files", lambda spark, data_dir: large_files)
    job(spark, "unused").collect()
    assert (file_count.value, oversized_batch_count.value) == (40, 0)
