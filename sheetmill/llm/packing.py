"""Pack documents into fixed-length sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Chunks of equal length are
interchangeable, so packing is planned on a length histogram, whose size is bounded by the sequence length.
Each chunk is then assigned a position by its rank among chunks of the same length. The result matches a
single pass over the whole corpus, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm import tokenizer
from sheetmill.llm.batches import (
    map_slices,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from sheetmill.llm.columns import nest_row, select_id_and_text, unnest_row
from sheetmill.operators.relational import alias_columns, with_prefix_sums
from sheetmill.scratch import stage

SEQUENCE_LENGTH = 1024

# For each divisor n, a chunk must be at least 1 / n of the sequence length to be swapped in.
_MIN_SWAP_LENGTH_DIVISORS = (6, 4, 8, 16)

# Size of the id range that monotonically_increasing_id() reserves for each partition.
_IDS_PER_PARTITION = 1 << 33

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    Null or empty text produces one chunk containing only ``end_id``. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    encoder = tokenizer.load_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, counts = encoder.ids(batch["text"])
        terminated_ids = np.insert(ids, counts_to_offsets(counts)[1:], end_id).astype(
            "<u4", copy=False
        )
        n_chunks = counts // capacity + 1
        doc_indices = parent_indices(n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        ends = counts[doc_indices] % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths) * terminated_ids.itemsize),
            pa.py_buffer(terminated_ids),
        ]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return [
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            ends - lengths,
            lengths,
            token_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_slices(
        select_id_and_text(docs), chunk_batch, schema, tokenizer.BYTES_PER_SLICE
    )


def pack_sequences(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and ``offset``, starting at 0 with no gaps.

    Rows of equal length, including duplicates, are placed in input order. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows. Both output
    columns are null if the length is null or outside the range 1 to ``capacity``.
    """
    length, rank = F.col("length"), F.col("rank")
    length_or_zero = (
        F.when(length.between(1, capacity), length).otherwise(0).cast("long")
    )
    rows = stage(
        nest_row(chunks, length=length_or_zero, arrival=F.monotonically_increasing_id())
    )
    histogram = dict(rows.filter(length > 0).groupBy("length").count().collect())
    plan = np.array(list(_iter_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_SLOT_COLUMNS)
    )

    ranked = with_prefix_sums(
        rows, "length", "arrival", block_size=_IDS_PER_PARTITION, rank=F.lit(1)
    )
    in_slot = (
        (ranked["length"] == slots["length"])
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return unnest_row(
        ranked.join(F.broadcast(slots), in_slot, "left"),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", rank_in_slot, F.col("per_sequence")),
        offset=F.col("first_offset")
        + rank_in_slot % F.col("per_sequence") * slots["length"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    columns = alias_columns(
        doc_ids=F.col("parts.doc_id"),
        lengths=F.col("parts.length"),
        token_ids=token_ids,
    )
    return packed.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return a packing plan as pairs of a bin pattern (chunk counts by length) and its number of consecutive bins.

    Short chunks are most useful for filling the final gaps, so swaps only use chunks of some minimum length.
    Planning is cheap, so several thresholds are tried and the plan with the fewest bins is returned.
    """
    plans = (
        list(_iter_bin_patterns(histogram, capacity, capacity // divisor))
        for divisor in _MIN_SWAP_LENGTH_DIVISORS
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def _iter_bin_patterns(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern and the number of bins that use it.

    A pattern is reused while enough chunks remain, so the pattern count does not scale with the chunk count.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern = Counter(_fill_bin(remaining.copy(), capacity, min_swap_length))
        n_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= n_bins * np.array(list(pattern.values()))
        yield pattern, n_bins


def _fill_bin(remaining: np.ndarray, capacity: int, min_swap_length: int) -> list[int]:
    """Greedily fill a bin with the longest chunks that fit, then try to swap the shortest for a better-fitting pair."""
    selected, free_space = [], capacity
    while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(candidates[-1])
        count = min(int(remaining[length]), free_space // length)
        selected += [length] * count
        remaining[length] -= count
        free_space -= length * count
    remaining[:min_swap_length] = 0
    pair = (
        _find_best_fit_pair(remaining, free_space + selected[-1])
        if free_space and len(selected) > 1
        else []
    )
    return selected[:-1] + pair if sum(pair) > selected[-1] else selected


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two remaining chunk lengths that best fill ``free_space``, breaking ties by smallest difference."""
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(remaining[: free_space + 1], 2)
    )
    partner_indices = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    pair_sums = np.where(partner_indices >= 0, lengths + lengths[partner_indices], 0)
    if not pair_sums.any():
        return []
    best_index = pair_sums.argmax()
    return [int(lengths[best_index]), int(lengths[partner_indices[best_index]])]


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row for each length in each bin pattern, with its rank range and start position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_bins, count, sequence_id, offset
            next_rank[length] += count * n_bins
            offset += length * count
        sequence_id += n_bins
