"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import jaccard_join, signature_tree
from sheetmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_by_jaccard,
)
from sheetmill.scratch import staging
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    find_jaccard_edges,
    generate_text,
    apply_word_edits,
    build_shingles,
)


def build_edge_case_corpus() -> list[tuple]:
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(apply_word_edits(chain[-1], step, 4))
    near_threshold = [
        apply_word_edits(generate_text(2, 150), seed, 2 + seed % 3)
        for seed in range(60)
    ]
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(100 + seed, seed)}"
        for seed in range(2, 50)
    ]
    short_texts = [
        generate_text(seed, 4 + seed % 9, vocabulary=2) for seed in range(90)
    ]
    at_threshold = ["a b c d e f g h", "A B C D E F G", "p q r s t u v", "p q r s t u"]
    long_texts = [
        generate_text(4, 60_000),
        apply_word_edits(generate_text(4, 60_000), 0, 500),
    ]
    texts = [
        *chain,
        *near_threshold,
        *boilerplate,
        *short_texts,
        *at_threshold,
        *[generate_text(5, 30)] * 20,
    ]
    return [
        *((n * 37 % 499, text) for n, text in enumerate(texts + long_texts)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def expected():
    rows = build_edge_case_corpus()
    shingles = [build_shingles(text) for _, text in rows]
    return rows, shingles, find_jaccard_edges(shingles)


@pytest.mark.parametrize("tile_size", [1 << 18, 1500])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, expected, tile_size):
    rows, shingles, edges = expected
    ids = [doc_id for doc_id, _ in rows]
    clusters = cluster_by_jaccard(documents(spark, rows), tile_size=tile_size)
    expected_clusters = Counter(
        zip(ids, map(len, shingles), corpus.min_component_ids(ids, edges))
    )
    assert (
        collect_multiset(clusters, "doc_id", "n_shingles", "component_id")
        == expected_clusters
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = list(
        {
            text: (doc_id, text) for doc_id, text in build_edge_case_corpus()[:230]
        }.values()
    )
    shingles = [build_shingles(text, 3) for _, text in rows]
    expected_pairs = Counter(
        (
            *sorted((rows[i][0], rows[j][0])),
            len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]),
        )
        for i, j in find_jaccard_edges(shingles, 80)
    )
    pairs = find_similar_pairs(
        documents(spark, rows), percent=80, words=3, tile_size=3000
    )
    assert collect_multiset(pairs, "doc_id", "other_id", "similarity") == expected_pairs


def test_large_cluster_is_tiled_and_connected_by_few_edges(spark):
    rows = [(n, apply_word_edits(generate_text(0, 100), n, 1)) for n in range(3000)]
    with staging() as stage:
        join = jaccard_join._JaccardJoin(
            percent=75, words=5, tile_size=100_000, stage=stage, spanning=True
        )
        _, _, shingles = join.read(documents(spark, rows))
        edges = join.links(shingles).collect()
    assert (
        len(rows) - 1 <= len(edges) < 2 * len(rows)
        and max(Counter(edge.tile for edge in edges).values()) < 700
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (7, text),
        (3, apply_word_edits(text, 0, 1)),
        (3, apply_word_edits(text, 0, 1)),
        (5, generate_text(1, 100)),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, (None, text), (None, "alone")])
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([3, 5, 8, 9, None])
    assert corpus.keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 6), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_does_not_prune_similar_pairs(token_sets, threshold_pct):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = signature_tree.token_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]), sizes
    )
    edges = find_jaccard_edges(token_sets, threshold_pct)
    split_idx = len(token_sets) // 3 + 1

    leaves = signature_tree.build_leaf_level(bitmaps, sizes)
    assert (
        sorted(
            (a, b)
            for a, b, _ in signature_tree.find_similar_leaves(
                leaves, leaves, threshold_pct
            ).T
        )
        == edges
    )
    left, right = (
        signature_tree.build_leaf_level(bitmaps[part], sizes[part])
        for part in (slice(split_idx), slice(split_idx, None))
    )
    cross_edges = sorted(
        (a, b + split_idx)
        for a, b, _ in signature_tree.find_similar_leaves(left, right, threshold_pct).T
    )
    assert cross_edges == [(a, b) for a, b in edges if a < split_idx <= b]
