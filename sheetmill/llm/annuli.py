"""Top-k search of one shard of a pivot-distance index for a block of queries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from sheetmill.llm.batches import flatten_list_array, concat_ranges, run_starts

VECTORS_PER_ANNULUS = 128

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point error.
_SLACK = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert integer vectors to a zero-padded matrix with one row per vector."""
    components, lengths = flatten_list_array(vectors)
    rows = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = components
    return rows


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.linalg.norm(vectors, axis=1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    squared_distances = (
        norms(vectors)[:, None] ** 2
        + norms(pivots) ** 2
        - 2 * _dot_products(vectors, pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def score_upper_bound[Numbers](
    query_norm: Numbers, longest: Numbers, min_distance: Numbers
) -> Numbers:
    """Return an upper bound on the score of vectors with norm <= ``longest`` at least ``min_distance`` from the query.

    The bound follows from 2 q·x = |q|² + |x|² - |q - x|². Accepts both arrays and Spark columns.
    """
    return (
        (query_norm * query_norm + longest * longest) * (1 + _SLACK)
        - min_distance * min_distance
    ) / 2


def search_shard(
    queries: pa.Table, shard: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top k vectors in the shard, among those scoring at least its ``to_beat`` threshold."""
    shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    query_vectors = to_padded_matrix(queries["vector"])
    vectors = to_padded_matrix(shard["vector"])
    # Floating point is much faster, and is exact as long as every sum fits in the 53-bit significand.
    if norms(query_vectors).max() * norms(vectors).max() < 2**52:
        query_vectors = query_vectors.astype(float)
        vectors = vectors.astype(float)
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    starts = run_starts(
        shard["pivot"].to_numpy(), np.arange(len(shard)) // VECTORS_PER_ANNULUS
    )
    members = [
        start + np.argsort(ids[start:end])
        for start, end in pairwise([*starts, len(shard)])
    ]
    bounds = _annulus_bounds(query_vectors, shard, starts, pivots)
    probe_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)

    to_beat = queries["to_beat"].fill_null(_NO_SCORE + 1).to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    probed = 0
    while (
        to_probe := (probe_ranks >= probed)
        & (probe_ranks <= 2 * probed)
        & (bounds >= to_beat[:, None])
    ).any():
        hits = [top_k]
        for annulus in np.flatnonzero(to_probe.any(axis=0)):
            rows = np.flatnonzero(to_probe[:, annulus])
            columns = members[annulus]
            scores = _dot_products(query_vectors[rows], vectors[columns]).astype(
                np.int64
            )
            scores[query_ids[rows, None] == ids[columns]] = _NO_SCORE
            hits.append(_hits(scores, rows, ids[columns], to_beat, k))
        top_k, ranks = _select_top_k(np.hstack(hits), k)
        to_beat[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        probed = 2 * probed + 1
    return pa.table(
        {
            "query": queries["query"].take(top_k[0]),
            "query_id": query_ids[top_k[0]],
            "vec_id": top_k[1],
            "score": top_k[2],
        }
    )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _annulus_bounds(
    query_vectors: np.ndarray, shard: pa.Table, starts: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    radii = shard["distance"].to_numpy()
    max_norms = np.maximum.reduceat(shard["norm"].to_numpy(), starts)
    pivot_dists = distances(query_vectors, pivots[shard["pivot"].to_numpy()[starts]])
    min_dists = np.maximum(
        pivot_dists - np.maximum.reduceat(radii, starts), radii[starts] - pivot_dists
    ).clip(0)
    return score_upper_bound(norms(query_vectors)[:, None], max_norms, min_dists)


def _hits(
    scores: np.ndarray,
    rows: np.ndarray,
    sorted_ids: np.ndarray,
    to_beat: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query index, vector ID and score of each query's top k hits that meet its threshold."""
    has_hits = scores.max(axis=1) >= to_beat[rows]
    scores, rows = scores[has_hits], rows[has_hits]
    columns = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    top_scores = np.take_along_axis(scores, columns, axis=1)
    row, rank = np.nonzero(top_scores >= to_beat[rows, None])
    return np.stack([rows[row], sorted_ids[columns[row, rank]], top_scores[row, rank]])


def _select_top_k(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k hits for each query and their zero-based ranks."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    counts = np.bincount(hits[0])
    ranks = concat_ranges(np.zeros_like(counts), counts)
    return hits[:, ranks < k], ranks[ranks < k]
