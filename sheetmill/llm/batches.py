"""Helpers for running vectorised code on size-bounded Arrow slices and for working with flattened list arrays."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays can use up to 50 times as much memory as the input text.
BYTES_PER_SLICE = 1 << 20


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the operating system when the context exits.

    Spark reuses Python workers across tasks, so each would otherwise retain its peak memory usage twice:
    once in Arrow's allocator and once in NumPy's.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()


def iter_slices(
    texts: pa.Array, target_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes`` bytes of text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(counts_to_offsets(sizes)[:-1] // target_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    target_bytes: int = BYTES_PER_SLICE,
) -> DataFrame:
    """Map each slice of rows to the output columns that ``func`` returns. Slices are sized by the ``text`` column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in batches:
                for row_slice in iter_slices(batch["text"], target_bytes):
                    yield pa.record_batch(
                        list(func(batch[row_slice])), names=arrow_schema.names
                    ).cast(arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def map_text(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = BYTES_PER_SLICE,
) -> Column:
    """Compute one value per text by applying ``func`` to each slice in an Arrow UDF."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        with returning_memory():
            return pa.concat_arrays(
                [
                    func(texts[row_slice])
                    for row_slice in iter_slices(texts, target_bytes)
                ]
            )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it when filtering on its result.
    return apply.asNondeterministic()(text)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
