"""Cluster near-duplicate texts by edit distance, using LSH banding of their fingerprints and exact verification.

1. Deduplicate identical texts into one node each, and bucket the nodes that share a band.
2. Verify every node against the first in its bucket, which connects most near-duplicates in linear time.
3. Banding has false negatives, especially for long texts, so :mod:`sheetmill.llm.edit_sketches` builds new buckets
   that cover every potential match that is not yet connected.
4. Partition these buckets into tiles of bounded size and compare each bucket's tiles pairwise. Tasks emit only
   the pairs that pass the count filter.
5. Verify the best candidate pair for each node, then all pairs that are still in different components.
   Pairs are shuffled in bundles that store each of their texts once.

The count filter (Ukkonen, 1992) has no false negatives: one edit changes at most q of a text's character q-grams.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm import signature_tree
from sheetmill.llm.batches import (
    flatten_list_array,
    map_slices,
    counts_to_offsets,
    parent_indices,
    splitmix64,
)
from sheetmill.llm.classes import with_component_ids, with_roots, flag_label_outliers
from sheetmill.llm.columns import content_hash, select_id_and_text
from sheetmill.llm.edit_diagonals import within_edit_threshold
from sheetmill.llm.edit_fingerprints import MAX_EDIT_SHARE, fingerprint
from sheetmill.llm.edit_sketches import find_candidate_groups
from sheetmill.llm.words import hash_ngrams
from sheetmill.operators.graph import connected_components
from sheetmill.operators.relational import join_skewed, alias_columns
from sheetmill.scratch import stage, staging

CHARACTERS_PER_TILE = 1 << 18
GRAM_CHARACTERS = 5

# Fixed per-node overhead in characters, which bounds the number of pairs in a tile of short texts.
_NODE_WEIGHT = 256

# Sketches are compared without further expansion, so their tiles hold this many bytes per character of tile size.
_SKETCH_BYTES_PER_CHARACTER = 32

# Below this length, applying the count filter to a single pair costs more than computing its edit distance.
_CHARACTERS_WORTH_COUNTING = 1 << 16


def cluster_by_edit_distance(
    docs: DataFrame,
    *,
    max_share: float = MAX_EDIT_SHARE,
    seed: int = 0,
    tile_size: int = CHARACTERS_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the minimum ID in its connected component of matching texts.

    Two texts match if their edit distance is at most ``max_share`` times the longer length. There are no false
    positives or false negatives. ``seed`` seeds the fingerprints and ``tile_size`` bounds the memory per task;
    neither affects the result.

    Identical texts share a component, with null treated as empty. Duplicate rows and rows with a null ID are
    processed like any other. Other columns are ignored, and empty input produces empty output.
    """
    hashed_docs = select_id_and_text(docs).withColumn("address", content_hash("text"))
    with staging() as stage_temp:
        unique_texts = hashed_docs.groupBy("address").agg(
            *alias_columns(doc_id=F.min("doc_id"), text=F.any_value("text"))
        )
        indexed_texts = unique_texts.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.length("text")}
        )
        nodes = stage_temp(
            indexed_texts.withColumn("bands", fingerprint(F.col("text"), seed))
        )

        def stage_texts(node_ids: DataFrame) -> DataFrame:
            return stage_temp(
                nodes.select("node", "text").join(node_ids, "node", "left_semi")
            )

        head_pairs = stage_temp(_pair_with_bucket_heads(nodes, max_share))
        head_pair_texts = stage_texts(
            head_pairs.select(F.explode(F.array("src", "dst")).alias("node"))
        )
        roots = connected_components(
            _verify_pairs(head_pairs, head_pair_texts, max_share)
        )

        candidates = stage_temp(
            find_candidate_groups(
                nodes, roots, max_share, tile_size * _SKETCH_BYTES_PER_CHARACTER
            )
        )
        assignments = _assign_tile_pairs(
            stage_temp(flag_label_outliers(candidates, "bucket", "root")), tile_size
        )
        candidate_texts = stage_texts(candidates)
        pairs = stage_temp(
            _drop_connected_pairs(
                _screen_tile_pairs(assignments, candidate_texts, max_share), roots
            )
        )

        roots = connected_components(
            _verify_pairs(
                _select_best_pair_per_node(pairs), candidate_texts, max_share
            ).union(roots)
        )
        remaining_edges = _verify_pairs(
            _drop_connected_pairs(pairs, roots), candidate_texts, max_share
        )
        components = with_component_ids(
            nodes.select("node", "address", "doc_id"), remaining_edges.union(roots)
        )
        return stage(
            hashed_docs.join(components, "address").select("doc_id", "component_id")
        )


def find_candidate_pairs(tiles: pa.Table, max_share: float) -> pa.Table:
    """Return the ``node`` pairs whose ``text`` passes the length and n-gram filters, with ``src`` > ``dst``.

    The input holds one or two ``tile`` values. With two, only cross-tile pairs are returned. ``unshared`` counts
    the n-grams of the longer text that are missing from the other.
    """
    nodes = tiles["node"].to_numpy()
    tile_ids = tiles["tile"].to_numpy()
    ngrams = [_ngram_occurrence_hashes(text) for text in tiles["text"].to_pylist()]
    lengths = np.array([len(hashes) for hashes in ngrams])
    bitmaps = signature_tree.token_bitmaps(np.concatenate(ngrams), lengths)
    length_order = np.argsort(lengths)
    tile_rows = [
        length_order[tile_ids[length_order] == tile_id]
        for tile_id in np.unique(tile_ids)
    ]
    trees = [
        signature_tree.build_leaf_level(bitmaps[rows], lengths[rows])
        for rows in tile_rows
    ]

    max_changed_share = GRAM_CHARACTERS * max_share
    min_jaccard_percent = max(
        math.ceil(100 * (1 - max_changed_share) / (1 + max_changed_share)) - 1, 0
    )
    a, b, shared = signature_tree.find_similar_leaves(
        trees[0], trees[-1], min_jaccard_percent
    )
    a, b = tile_rows[0][a], tile_rows[-1][b]
    length_filter = (
        np.abs(lengths[a] - lengths[b])
        <= np.maximum(lengths[a], lengths[b]) * max_share
    )
    left = nodes[a[length_filter]]
    right = nodes[b[length_filter]]
    unshared = (np.maximum(lengths[a], lengths[b]) - shared)[length_filter]
    return pa.table(
        {
            "src": np.maximum(left, right),
            "dst": np.minimum(left, right),
            "unshared": unshared,
        }
    )


def passes_ngram_filter(one: str, other: str, max_share: float) -> bool:
    """Check whether two texts share enough n-grams to possibly be within the edit threshold."""
    max_length = max(len(one), len(other))
    shared = np.intersect1d(
        _ngram_occurrence_hashes(one),
        _ngram_occurrence_hashes(other),
        assume_unique=True,
    )
    return len(shared) >= max_length - GRAM_CHARACTERS * int(max_length * max_share)


def is_near_duplicate(one: str, other: str, max_share: float) -> bool:
    """Check whether the edit distance of two texts is at most ``max_share`` times the longer length."""
    return within_edit_threshold(
        one + other,
        np.array([len(one), len(other)]),
        np.array([0]),
        np.array([1]),
        max_share,
    ).item()


def _ngram_occurrence_hashes(text: str) -> np.ndarray:
    """Hash the n-gram at each position with its occurrence number, so that set operations count repeated n-grams."""
    padded = np.frombuffer(
        (text + " " * (GRAM_CHARACTERS - 1)).encode("utf-32-le"), "<u4"
    )
    ngrams = np.sort(
        hash_ngrams(splitmix64(padded), np.array([len(padded)]), GRAM_CHARACTERS)[0]
    )
    return ngrams ^ splitmix64(np.arange(len(ngrams)) - np.searchsorted(ngrams, ngrams))


def _pair_with_bucket_heads(nodes: DataFrame, max_share: float) -> DataFrame:
    """Pair each node (``src``) with the first node (``dst``) of each of its buckets, subject to the length filter."""
    bands = nodes.select("node", "length", F.posexplode("bands"))
    entries = bands.select("node", "length", F.xxhash64("pos", "col").alias("bucket"))
    aggregations = alias_columns(
        first=F.min("node"), last=F.max("node"), first_length=F.min_by("length", "node")
    )
    bucket_heads = (
        entries.groupBy("bucket")
        .agg(*aggregations)
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    length_filter = (
        F.abs(F.col("length") - F.col("first_length"))
        <= F.greatest("length", "first_length") * max_share
    )
    pairs = join_skewed(entries, bucket_heads, ["bucket"]).filter(
        (F.col("node") != F.col("first")) & length_filter
    )
    return pairs.select(
        *alias_columns(src=F.col("node"), dst=F.col("first"), bundle=F.col("node"))
    ).distinct()


def _assign_tile_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign each node to a ``tile`` in its bucket, and emit one row per tile pair (``meeting``) involving that tile.

    Outlier tiles are numbered first and paired with every tile. The remaining nodes are already connected to
    each other, so their tiles are paired only with outlier tiles.
    """
    is_outlier = F.col("strays")
    outlier_tiles = F.col("stray_tiles")
    other_tiles = F.col("other_tiles")
    weight = F.col("length") + _NODE_WEIGHT
    node_hash = F.xxhash64("node")
    num_tiles = [
        F.ceil(F.sum(F.when(condition, weight)) / tile_size)
        for condition in (is_outlier, ~is_outlier)
    ]
    counts = entries.groupBy("bucket").agg(
        *alias_columns(stray_tiles=num_tiles[0], other_tiles=num_tiles[1])
    )

    tile = F.when(is_outlier, F.pmod(node_hash, outlier_tiles)).otherwise(
        outlier_tiles + F.pmod(node_hash, other_tiles)
    )
    partners = F.sequence(
        F.lit(0), outlier_tiles + F.when(is_outlier, other_tiles).otherwise(0) - 1
    )
    tiled = (
        join_skewed(entries, counts, ["bucket"])
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(partners))
    )
    return tiled.select(
        "bucket",
        "node",
        "tile",
        F.sort_array(F.array("tile", "partner")).alias("meeting"),
    )


def _screen_tile_pairs(
    assignments: DataFrame, nodes: DataFrame, max_share: float
) -> DataFrame:
    """Return deduplicated candidate pairs, each with a ``bundle`` ID from one of the tile pairs that produced it."""

    def find_candidates(tiles: pa.Table) -> pa.Table:
        pairs = find_candidate_pairs(tiles, max_share)
        return pairs.append_column("bundle", pa.repeat(tiles["bundle"][0], len(pairs)))

    tile_texts = assignments.join(nodes.select("node", "text"), "node").withColumn(
        "bundle", F.xxhash64("bucket", "meeting")
    )
    tile_pairs = _repartition_by_keys(tile_texts, "bucket", "meeting").groupBy(
        "bucket", "meeting"
    )
    pairs = tile_pairs.applyInArrow(
        find_candidates, "src long, dst long, unshared long, bundle long"
    )
    return pairs.groupBy("src", "dst").agg(
        *alias_columns(unshared=F.min("unshared"), bundle=F.min("bundle"))
    )


def _select_best_pair_per_node(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.withColumn("node", F.explode(F.array("src", "dst")))
    best_pairs = endpoints.groupBy("node").agg(
        F.min(F.struct("unshared", "src", "dst", "bundle")).alias("pair")
    )
    return best_pairs.select("pair.*").distinct()


def _drop_connected_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        pairs = with_roots(
            pairs.withColumn("node", F.col(endpoint)), roots
        ).withColumnRenamed("root", f"{endpoint}_root")
    return pairs.filter(F.col("src_root") != F.col("dst_root")).drop(
        "node", "src_root", "dst_root"
    )


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, max_share: float) -> DataFrame:
    """Return the pairs whose exact edit distance is within the threshold."""

    def verify(bundles: pa.RecordBatch) -> list:
        return _find_edges(bundles, max_share)

    return map_slices(_bundle_pairs(pairs, nodes), verify, "src long, dst long")


def _bundle_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one row per ``bundle`` with its ``nodes``, their ``lengths``, ``partners`` and concatenated ``text``."""
    partner = F.when(F.col("node") == F.col("src"), F.col("dst"))
    endpoints = pairs.withColumn("node", F.explode(F.array("src", "dst")))
    members = endpoints.groupBy("bundle", "node").agg(
        F.collect_list(partner).alias("partners")
    )
    member = F.struct("node", "partners", "text", F.length("text").alias("length"))
    columns = alias_columns(
        nodes=F.col("members.node"),
        lengths=F.col("members.length"),
        partners=F.col("members.partners"),
        text=F.array_join("members.text", ""),
    )
    return (
        _repartition_by_keys(
            members.join(nodes.select("node", "text"), "node"), "bundle"
        )
        .groupBy("bundle")
        .agg(F.collect_list(member).alias("members"))
        .select(*columns)
        .sortWithinPartitions(F.array_max("lengths"))
    )


def _find_edges(bundles: pa.RecordBatch, max_share: float) -> list:
    text = "".join(bundles["text"].to_pylist())
    (nodes, _), (lengths, _) = flatten_list_array(bundles["nodes"]), flatten_list_array(
        bundles["lengths"]
    )
    partners, counts = flatten_list_array(bundles["partners"].flatten())
    node_order = np.argsort(nodes)
    offsets = counts_to_offsets(lengths)
    a, b = (
        parent_indices(counts),
        node_order[np.searchsorted(nodes, partners, sorter=node_order)],
    )

    is_candidate = np.ones(len(a), bool)
    for pair in np.flatnonzero(lengths[a] > _CHARACTERS_WORTH_COUNTING):
        is_candidate[pair] = passes_ngram_filter(
            *(text[offsets[n] : offsets[n + 1]] for n in (a[pair], b[pair])), max_share
        )
    a, b = a[is_candidate], b[is_candidate]
    is_match = within_edit_threshold(text, lengths, a, b, max_share)
    return [nodes[a[is_match]], nodes[b[is_match]]]


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count, so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
