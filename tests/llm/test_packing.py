"""Tests that packed sequences contain every token exactly once and best-two-fit wastes little capacity."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def pack_into_bins(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements(), reverse=True)
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def unpack_ids(packed: bytes) -> tuple:
    return tuple(np.frombuffer(packed, "<u4").tolist())


def test_swapping_smallest_chunk_for_two_uses_fewer_bins_than_greedy():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_packing_plan_stays_small_for_large_chunk_counts():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    patterns = list(best_two_fit(histogram, 1024))
    assert len(patterns) < 5000
    assert sum(repeats for _, repeats in patterns) * 1024 < 1.001 * sum(
        n * length for length, n in histogram.items()
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_each_chunk_is_packed_once_and_fits_no_earlier_bin(lengths):
    bins = pack_into_bins(lengths, 30)
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    for n, bin_lengths in enumerate(bins):
        assert sum(bin_lengths) <= 30 and all(
            sum(bin_lengths) + min(later_bin) > 30 for later_bin in bins[n + 1 :]
        )


def test_packed_chunks_are_contiguous_and_reconstruct_documents(spark, plain_tokenizer):
    boundary_rows = [(500 + n, "a" + " a" * n) for n in (61, 62, 63, 126, 127)]
    rows = [
        *((n, generate_text(n, n % 23)) for n in range(300)),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    rows += [(600, generate_text(0, 20_000)), (601, "one long " + "word" * 50_000)]
    packed_df = pack_sequences(
        chunk_documents(documents(spark, rows), end_id=2, capacity=64), 64
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = (*plain_tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for chunk, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[doc_id, chunk, max(end - 64, 0), ids[max(end - 64, 0) : end]] += 1
    assert (
        Counter((c.doc_id, c.piece, c.start, unpack_ids(c.token_ids)) for c in chunks)
        == expected
    )

    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        assert unpack_ids(sequences[chunk.sequence_id].token_ids)[chunk.offset :][
            : chunk.length
        ] == unpack_ids(chunk.token_ids)
    assert (
        max(seq_lengths.values()) == 64
        and len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / 64
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [(length, "kept", "replaced") for length in (None, -1, 0, 11, 6, 4)]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, "length int, rank string, offset string"), 10
    )
    expected = [(length, "kept", None, None) for length in (None, -1, 0, 11)] + [
        (6, "kept", 0, 0),
        (4, "kept", 0, 6),
    ]
    assert collect_multiset(
        packed_df, "length", "rank", "sequence_id", "offset"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(chunk_documents(documents(spark, []), end_id=2)).count() == 0
