"""Tests for connected components, hop distances and spelling clusters against brute-force results."""

from itertools import pairwise, product
from random import Random
from unittest import mock

from sheetmill import scratch
from sheetmill.operators import graph, spelling
from tests.support.spark import pick


def compute_bfs_depths(seeds, edges) -> dict:
    depths, frontier, depth = {}, set(seeds), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - depths.keys(), depth + 1
    return depths


def generate_random_graph(rng: Random) -> tuple[list[int], list[tuple[int, int]]]:
    """Return shuffled nodes for a long chain, plus edges for a sparse random graph, a hub and a self-loop."""
    chain = rng.sample(range(1000, 1400), 400)
    sparse_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(330)]
    return chain, sparse_edges + [(5, node) for node in range(500, 560)] + [
        (node, 5) for node in range(530, 590)
    ] + [(999, 999)]


def test_connected_components_converge_quickly_on_long_chain(spark):
    chain, edges = generate_random_graph(Random(1))
    edges += pairwise(chain)
    undirected_edges, roots = edges + [edge[::-1] for edge in edges], {}
    for node in sorted({src for src, _ in undirected_edges}):
        if node not in roots:
            roots |= dict.fromkeys(compute_bfs_depths([node], undirected_edges), node)
    with mock.patch.object(scratch, "written", wraps=scratch.written) as write_spy:
        components_df = graph.connected_components(
            spark.createDataFrame(edges, "src int, dst int")
        )
    assert pick(components_df, "node", "root") == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert write_spy.call_count <= 12


def test_hop_distances_converge_quickly_on_long_bidirectional_chain(spark):
    chain, edges = generate_random_graph(Random(2))
    edges += [
        *pairwise(chain),
        *pairwise(reversed(chain)),
        (0, 589),
        (500, chain[0]),
        (chain[20], chain[90]),
    ]
    seeds = [0, 1, 1, 2000]
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "node int")
    with mock.patch.object(scratch, "written", wraps=scratch.written) as write_spy:
        distances_df = graph.hop_distances(
            seeds_df, spark.createDataFrame(edges, "src int, dst int")
        )
    assert pick(distances_df, "node", "depth") == sorted(
        compute_bfs_depths(seeds, edges).items()
    )
    assert write_spy.call_count <= 16


def test_relaxes_edges_only_from_newly_improved_nodes(spark):
    distances_df = spark.createDataFrame(
        [(1, 0, True), (2, 0, False)], "node int, depth int, improved boolean"
    )
    edges_df = spark.createDataFrame(
        [(1, 3, 1), (2, 4, 1)], "src int, dst int, hops int"
    )
    assert pick(graph._relax_distances(distances_df, edges_df), "node", "improved") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_long_keys_cluster_transitively_at_edit_distance_one(spark):
    long_key = "abcdefghij" * 30
    clusters = [
        {
            "thepcuon": 5,
            "thepcuong": 5,
            "thepcuongx": 1,
            "xthepcuon": 2,
            "thepcon": 1,
            "thepcan": 1,
        },
        {"thepco": 9},
        {"thpecuon": 1},
        {long_key + "a": 2, long_key + "b": 2, long_key[1:] + "a": 1},
        {"z" + long_key + "z": 1},
    ]
    key_counts = [item for cluster in clusters for item in cluster.items()]
    counts_df = spark.createDataFrame(key_counts, "key string, uses bigint")
    expected = sorted(
        (key, next(iter(cluster)), len(cluster))
        for cluster in clusters
        for key in cluster
    )
    assert (
        pick(
            spelling.cluster_keys(counts_df, "key", "uses", 7),
            "key",
            "standard_key",
            "cluster_size",
        )
        == expected
    )


def test_detects_single_edit_at_every_position_of_long_key(spark):
    rng, key_counts, expected = Random(5), [], []
    for length in (63, 64, 65, 128, 140):
        for position, num_replaced in product(range(length + 1), (0, 1)):
            key = "".join(rng.choices("abcdefgh", k=length))
            typo = key[:position] + "z" + key[position + num_replaced :]
            key_counts += [(key, 2), (typo, 1), (f"y{typo}y", 1)]
            expected += [(key, key), (typo, key), (f"y{typo}y",) * 2]
    clusters_df = spelling.cluster_keys(
        spark.createDataFrame(key_counts, "key string, uses bigint"), "key", "uses", 7
    )
    assert pick(clusters_df, "key", "standard_key") == sorted(expected)
