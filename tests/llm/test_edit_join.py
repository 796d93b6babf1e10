"""Test that LSH banding with verification clusters near-duplicates, with no matches lost to tiling or filtering."""

import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetmill.llm import edit_join
from sheetmill.llm.edit_diagonals import within_edit_threshold
from sheetmill.llm.edit_join import (
    CHARACTERS_PER_TILE,
    cluster_by_edit_distance,
    is_near_duplicate,
    passes_ngram_filter,
    find_candidate_pairs,
)
from sheetmill.llm.edit_sketches import max_hamming_distance, sketch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    add_typos,
    generate_text,
    min_component_ids,
)


def get_candidate_pairs(
    texts: list[str], tiles: list[int], max_edit_ratio: float = 0.05
) -> set[tuple[int, int]]:
    pairs = find_candidate_pairs(
        pa.table({"node": range(len(texts)), "tile": tiles, "text": texts}),
        max_edit_ratio,
    )
    return {(pair["src"], pair["dst"]) for pair in pairs.to_pylist()}


def test_clusters_near_duplicates_but_not_texts_sharing_only_a_prefix(spark):
    originals = [
        f"{generate_text(0, 100)} {generate_text(n + 1, 60)}" for n in range(12)
    ]
    rows = [
        (10 * n + copy, add_typos(text, copy, 2 * copy))
        for n, text in enumerate(originals)
        for copy in range(4)
    ]
    expected = [(doc_id, doc_id // 10 * 10) for doc_id, _ in rows]
    expected += [(doc_id, doc_id if text else 900) for doc_id, text in EDGE_CASE_ROWS]
    assert collect_multiset(
        cluster_by_edit_distance(documents(spark, rows + EDGE_CASE_ROWS)),
        "doc_id",
        "component_id",
    ) == Counter(expected)


@pytest.mark.parametrize(
    "lengths, tile_size",
    [((20, 300), 50), ((20, 300, 5000, 20_000), CHARACTERS_PER_TILE)],
)
def test_finds_all_duplicates_within_threshold_regardless_of_edit_position(
    spark, lengths, tile_size
):
    # Synthetic edits: add a header, remove a prefix, add evenly spaced typos, and exceed the threshold by one typo.
    edits = [
        lambda text: "#" * (len(text) // 19) + text,
        lambda text: text[len(text) // 20 :],
        lambda text: re.sub("(.{10}).(.{9})", r"\1#\2", text),
        lambda text: "#" + re.sub("(.{10}).(.{9})", r"\1#\2", text)[1:],
    ]
    rows, expected = [], []
    for n, (length, edit) in enumerate(product(lengths, edits)):
        text = generate_text(n, length)[:length]
        rows += [(2 * n, text), (2 * n + 1, edit(text))]
        expected += [2 * n, 2 * n + (edit is edits[-1])]
    clusters = cluster_by_edit_distance(documents(spark, rows), tile_size=tile_size)
    assert collect_multiset(clusters, "doc_id", "component_id") == Counter(
        enumerate(expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(documents(spark, [])).count() == 0


def test_tiled_skewed_bucket_matches_brute_force_clusters(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr(edit_join, "fingerprint", lambda text, seed: F.array(F.lit(0)))
    originals = [
        f"{generate_text(0, 20)} {generate_text(n + 1, 20)}" for n in range(10)
    ]
    texts = [
        add_typos(text, copy, 5 * copy)
        for n, text in enumerate(originals)
        for copy in range(n + 1)
    ]
    pairs = [(i, j, a, b) for (i, a), (j, b) in combinations(enumerate(texts), 2)]
    is_match = 20 * F.levenshtein("a", "b") <= F.greatest(F.length("a"), F.length("b"))
    edges = (
        spark.createDataFrame(pairs, "i int, j int, a string, b string")
        .filter(is_match)
        .select("i", "j")
        .collect()
    )
    expected = min_component_ids(list(range(len(texts))), edges)

    clusters = cluster_by_edit_distance(
        documents(spark, list(enumerate(texts))), tile_size=3000
    )
    assert len(originals) < len(set(expected)) < len(texts)
    assert collect_multiset(clusters, "doc_id", "component_id") == Counter(
        enumerate(expected)
    )


def test_candidate_pairs_exclude_texts_sharing_only_a_prefix():
    texts = [f"{generate_text(0, 100)} {generate_text(n + 1, 100)}" for n in range(100)]
    texts += [add_typos(texts[6], 0, 30), add_typos(texts[7], 0, 30)]
    assert get_candidate_pairs(texts, [0] * 102) == {(100, 6), (101, 7)}
    assert get_candidate_pairs(texts, [0] * 101 + [1]) == {(101, 7)}


def test_ngram_filter_keeps_pair_with_worst_case_edits():
    text = "".join(chr(0x4E00 + pos) for pos in range(200))
    edited = "".join("x" if pos % 20 == 10 else char for pos, char in enumerate(text))
    assert get_candidate_pairs([text, edited], [0, 0]) == {
        (1, 0)
    } and passes_ngram_filter(text, edited, 0.05)
    assert not passes_ngram_filter(text, "x" + edited[1:], 0.05)


@settings(deadline=None)
@given(
    st.text("ab X😀", min_size=20, max_size=200),
    st.integers(0, 1000),
    st.integers(0, 10),
)
def test_ngram_filter_keeps_all_pairs_within_threshold(text, seed, n_edits):
    edited = add_typos(text, seed, n_edits)
    max_edit_ratio = (n_edits + 0.01) / max(len(text), len(edited))
    assert get_candidate_pairs([text, edited], [0, 1], max_edit_ratio) == {
        (1, 0)
    } and passes_ngram_filter(text, edited, max_edit_ratio)


@settings(deadline=None)
@given(
    st.text("abcdefg X😀", min_size=20, max_size=200),
    st.integers(0, 1000),
    st.integers(0, 10),
)
def test_sketch_hamming_distance_is_within_bound(text, seed, n_edits):
    for max_length in (210, 20_000):
        sketch_a, sketch_b = (
            sketch(variant, max_length, 0.05)
            for variant in (text, add_typos(text, seed, n_edits))
        )
        assert np.bitwise_count(sketch_a ^ sketch_b).sum() <= max_hamming_distance(
            n_edits, max_length
        )


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=30), st.text("ab😀", max_size=30), st.integers(0, 20))
def test_is_near_duplicate_matches_levenshtein_at_threshold_boundary(
    text_a, text_b, n_common_words
):
    text_a, text_b = (
        text[:10] + generate_text(0, n_common_words) + text[10:]
        for text in (text_a, text_b)
    )
    row = list(range(len(text_b) + 1))
    for i, char_a in enumerate(text_a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(text_b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    for limit in (max(row[-1] - 1, 0), row[-1], row[-1] + 5):
        assert is_near_duplicate(
            text_a, text_b, (limit + 0.5) / max(len(text_a), len(text_b), 1)
        ) == (row[-1] <= limit)


@pytest.mark.parametrize("alphabet", [0, 300, 70_000])
def test_vectorized_verification_applies_per_pair_thresholds(spark, alphabet):
    # The typos and the sequence of rare characters are synthetic.
    originals = [
        generate_text(0, 5),
        generate_text(0, 50),
        generate_text(0, 55),
        "ab" * 200,
    ]
    texts = [
        "",
        *(add_typos(text, copy, 2 * copy) for text in originals for copy in range(10)),
    ]
    pairs = [(i, j, a, b) for (i, a), (j, b) in combinations(enumerate(texts), 2)]
    is_match = 20 * F.levenshtein("a", "b") <= F.greatest(F.length("a"), F.length("b"))
    expected = collect_multiset(
        spark.createDataFrame(pairs, "i int, j int, a string, b string").filter(
            is_match
        ),
        "i",
        "j",
    )

    texts.append("".join(chr(0x10000 + n) for n in range(alphabet)))
    a, b = np.array([pair[:2] for pair in pairs]).T
    match_mask = within_edit_threshold(
        "".join(texts), np.array([len(text) for text in texts]), a, b, 0.05
    )
    assert expected and Counter(zip(a[match_mask], b[match_mask])) == expected


def test_verification_bundle_contains_each_text_once(spark):
    texts = [generate_text(n, 20) for n in range(30)]
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    pairs = spark.createDataFrame(
        list(combinations(range(30), 2)), "dst long, src long"
    ).withColumn("bundle", F.lit(0))
    (bundle,) = edit_join._bundle_pairs(pairs, nodes).collect()
    assert bundle.text == "".join(texts[node] for node in bundle.nodes)
    assert sorted(zip(bundle.nodes, map(sorted, bundle.partners))) == [
        (n, list(range(n))) for n in range(30)
    ]
