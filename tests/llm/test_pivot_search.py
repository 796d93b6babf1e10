"""Tests that the pivot-distance index returns the same results as brute-force search."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetmill.llm import annuli, pivot_search
from sheetmill.llm.pivot_search import ShardRouter, build_index, quantize
from tests.llm.corpus import collect_multiset

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(rows, queries, k) -> Counter:
    top_k = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return top_k


def table(spark, rows, id_col):
    return spark.createDataFrame(
        rows, f"{id_col} long, vector array<long>"
    ).withColumns(
        {name: F.lit("clash") for name in ("pivot", "shard", "query", "score")}
    )


def generate_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / annuli.norms(centroids)[:, None]
    return centroids[np.arange(n) % 12].astype(int) + rng.integers(-9, 9, (n, 8))


@pytest.mark.parametrize("shard_size", [8192, 70])
def test_search_is_exact_with_clusters_ties_and_varying_norms(spark, shard_size):
    rng = np.random.default_rng(1)
    scattered_vectors = rng.integers(-3, 4, (500, 8)) * rng.integers(0, 150, (500, 1))
    vectors = np.vstack(
        [generate_clustered_vectors(600), scattered_vectors, np.full((500, 8), -300)]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    with mock.patch.object(pivot_search, "QUERIES_PER_TASK", 50):
        index = build_index(table(spark, rows, "vec_id"), shard_size=shard_size)
        result_df = index.search(table(spark, rows[::11], "query_id"), 5)
    assert collect_multiset(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows, rows[::11], 5
    )
    assert max(collect_multiset(index.entries, "shard").values()) <= 2 * shard_size


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(
    spark, nothing_fits_a_broadcast
):
    large = 2**30 + 1
    valid_rows = [
        (1, [large, large]),
        (2, [large, large - 1]),
        (3, [1]),
        (3, [1]),
        (4, []),
        (5, [-2, 0, 7]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [1, 1]), (8, [2**40])]
    result_df = build_index(table(spark, rows, "vec_id")).search(
        table(spark, rows, "query_id"), 9
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )


def test_empty_index_returns_no_rows(spark):
    assert (
        build_index(table(spark, [], "vec_id"))
        .search(table(spark, [(1, [1, 2])], "query_id"), 5)
        .count()
        == 0
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<float>"
    ).select(quantize(F.col("x")))
    assert [row[0] for row in df.collect()] == [[128, -1], None, None, None, None]


def test_routes_queries_only_to_shards_that_can_reach_score_threshold(spark):
    pivots = spark.sparkContext.broadcast(np.array([[100.0, 0], [-100, 0], [0, 100]]))
    segments = [
        (0, 0, 0.0, 5.0, 100.0),
        (0, 1, 50.0, 60.0, 100.0),
        (1, 2, 0.0, 5.0, 100.0),
    ]
    schema = "pivot int, shard int, inner double, outer double, longest double"
    router = ShardRouter(pivots, spark.createDataFrame(segments, schema))
    rows = [(0, 9900, [100, 0]), (1, 8000, [100, 0]), (2, None, [-1, 100])]
    queries = spark.createDataFrame(
        rows, "query long, to_beat long, vector array<long>"
    )

    assert sorted(collect_multiset(router.homes(queries), "query", "shard")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    routes = collect_multiset(router.within_reach(queries), "query", "shard")
    assert routes == Counter([(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)])


def test_bounds_prune_most_vectors_in_clustered_shard():
    vectors = generate_clustered_vectors(6000)
    distances = annuli.distances(vectors, vectors[:12])
    index_cols = {
        "pivot": distances.argmin(axis=1),
        "distance": distances.min(axis=1),
        "norm": annuli.norms(vectors),
    }
    shard = pa.table(
        {"vec_id": np.arange(6000), "vector": vectors.tolist(), **index_cols}
    )
    query = pa.table(
        {
            "query": [0],
            "query_id": [0],
            "vector": [vectors[0]],
            "to_beat": pa.nulls(1, pa.int64()),
        }
    )
    with mock.patch.object(annuli, "_hits", wraps=annuli._hits) as hits_spy:
        assert len(annuli.search_shard(query, shard, vectors[:12], 5)) == 5
    assert sum(call.args[0].size for call in hits_spy.call_args_list) <= 500
