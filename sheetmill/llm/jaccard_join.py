"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes saturate.
Instead, similar sets are partitioned into tiles of bounded size, with one tree per tile:

1. Deduplicate identical texts into one node, and prune nodes that share too few shingles with the corpus.
2. Assign each node a leader: the node with the fewest exclusive shingles among those sharing a prefix shingle.
   Each leader's group forms one or more tiles, with the leader replicated to each. Self-join each tile's tree.
3. Any remaining edge has a prefix shingle that spans two tiles. Repartition the nodes with such shingles
   into new tiles, and join the trees of tiles that share one of these shingles.

When only connected components are needed, step 3 skips nodes already connected in step 2. This keeps the
cost linear in the size of a large near-duplicate cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm import signature_tree
from sheetmill.llm.batches import flatten_list_array, counts_to_offsets
from sheetmill.llm.classes import with_component_ids, flag_label_outliers
from sheetmill.llm.columns import (
    nest_row,
    content_hash,
    select_id_and_text,
    text_or_empty,
    unnest_row,
)
from sheetmill.llm.shingles import (
    SHINGLE_WORDS,
    count_exclusive_shingles,
    build_candidate_sets,
    keep_shared_shingles,
)
from sheetmill.operators.relational import join_skewed, alias_columns
from sheetmill.scratch import Stage, stage, staging

MIN_SIMILARITY_PERCENT = 75
SHINGLES_PER_TILE = 1 << 18

# Per-node overhead, in shingles, used when sizing tiles. Bounds the number of pairs in a tile of short texts.
_NODE_WEIGHT = 256


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    percent: int = MIN_SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    tile_size: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``address`` (the content hash) for each row.

    Two documents share an edge if their sets of ``words``-word shingles satisfy
    100 * intersection >= ``percent`` * union. Each connected component is identified by its smallest id.

    A text that is null or has no words has no shingles or edges, so its component id is its own id.
    Duplicate rows and rows with duplicate or null ids are all compared by text; a component with only null
    ids has a null component id. Other columns are ignored, and empty input returns no rows.
    """
    with staging() as stage_temp:
        join = _JaccardJoin(percent, words, tile_size, stage_temp, spanning=True)
        doc_hashes, nodes, shingle_sets = join.read(docs)
        components = with_component_ids(nodes, join.links(shingle_sets)).join(
            shingle_sets.select("node", "size"), "node"
        )
        component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        columns = alias_columns(n_shingles=F.col("size"), component_id=component_id)
        return stage(
            doc_hashes.join(components, "address").select("doc_id", *columns, "address")
        )


def find_similar_pairs(
    docs: DataFrame,
    *,
    percent: int = MIN_SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    tile_size: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id`` <= ``other_id``, with their ``similarity``.

    Identical texts are represented by their smallest id. Nulls and duplicates are handled as in
    :func:`cluster_by_jaccard`. Prefer that function for corpora with large near-duplicate clusters,
    where the number of pairs grows quadratically.
    """
    with staging() as stage_temp:
        join = _JaccardJoin(percent, words, tile_size, stage_temp, spanning=False)
        _, nodes, shingle_sets = join.read(docs)
        endpoints = alias_columns(
            one=F.least("src", "dst"), other=F.greatest("src", "dst")
        )
        pairs = join.links(shingle_sets).select(*endpoints, "similarity").distinct()
        for endpoint in ("one", "other"):
            pairs = pairs.join(
                nodes.select(
                    F.col("node").alias(endpoint),
                    F.col("doc_id").alias(f"{endpoint}_id"),
                ),
                endpoint,
            )
        ids = F.sort_array(F.array("one_id", "other_id"))
        return stage(
            pairs.select(*alias_columns(doc_id=ids[0], other_id=ids[1]), "similarity")
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    percent: int = MIN_SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts that tie for the smallest id, or whose
    cluster has only null ids, are all kept.
    """
    clusters = cluster_by_jaccard(docs, percent=percent, words=words)
    representatives = clusters.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keys_to_keep = representatives.select(_row_key(F.col("address")).alias("key"))
    deduplicated = nest_row(
        docs, key=_row_key(content_hash(text_or_empty()))
    ).dropDuplicates(["key"])
    return unnest_row(
        deduplicated.join(keys_to_keep.hint("shuffle_hash"), "key", "left_semi")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Configuration and steps of one join. With ``spanning``, finds only enough edges to connect each component."""

    percent: int
    words: int
    tile_size: int
    stage: Stage
    spanning: bool

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle must have a word"
            )

    def read(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's content hash, one node per distinct hash, and each node's shingle set."""
        rows = select_id_and_text(docs).withColumns(
            {"address": content_hash("text"), "text_hash": F.xxhash64("text")}
        )
        doc_hashes = self.stage(
            rows.withColumn("n_bytes", F.octet_length("text")).drop("text")
        )
        exclusive_counts = count_exclusive_shingles(
            rows, doc_hashes.agg(F.sum("n_bytes")).first()[0] or 0, self.words
        )
        distinct = doc_hashes.groupBy("address", "text_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        nodes = self.stage(
            distinct.join(exclusive_counts, "text_hash", "left").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )

        join_key = _row_key(F.col("address")).alias("key")
        texts = rows.select(join_key, "text").join(
            nodes.select(join_key, "node", "n_lone").hint("shuffle_hash"), "key"
        )
        return (
            doc_hashes,
            nodes,
            self.stage(
                build_candidate_sets(texts, self.words, self.percent).dropDuplicates(
                    ["node"]
                )
            ),
        )

    def links(self, shingle_sets: DataFrame) -> DataFrame:
        """Return edges from node ``src`` to node ``dst``. The result may contain duplicates."""
        shingle_sets = self.stage(keep_shared_shingles(shingle_sets, self.percent))
        followers = self.stage(
            self._tiled(self.stage(_choose_leaders(shingle_sets)), "leader")
        )
        leaders = followers.select("tile", F.col("leader").alias("node")).distinct()
        assignments = followers.filter(F.col("node") != F.col("leader")).select(
            "tile", "node", F.lit(False).alias("leads")
        )
        assignments = assignments.unionByName(
            leaders.withColumn("leads", F.lit(True))
        ).withColumn("side", F.lit(0))
        intra_tile_edges = self.stage(self._traverse(assignments, shingle_sets))

        local_roots = intra_tile_edges.filter(F.lit(self.spanning)).select(
            "tile", F.col("src").alias("node"), "dst"
        )
        labeled = followers.join(local_roots, ["tile", "node"], "left").withColumn(
            "label", F.coalesce("dst", "node")
        )
        unresolved = self.stage(
            _filter_unresolved_prefixes(
                _explode_prefixes(shingle_sets).join(
                    labeled.drop("size", "dst"), "node"
                )
            )
        )
        if unresolved.isEmpty():
            return intra_tile_edges
        return intra_tile_edges.unionByName(
            self._traverse(self._seats_in_tile_pairs(unresolved), shingle_sets)
        )

    def _tiled(self, nodes: DataFrame, *group_cols: str) -> DataFrame:
        """Hash-partition each group's nodes into tiles, scaling the tile count with the group's total size."""
        tile_counts = nodes.groupBy(*group_cols).agg(
            F.ceil(F.sum(F.col("size") + _NODE_WEIGHT) / self.tile_size).alias("parts")
        )
        tile_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), F.col("parts")))
        return (
            join_skewed(nodes, tile_counts, group_cols)
            .withColumn("tile", tile_id)
            .drop("parts")
        )

    def _seats_in_tile_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Assign nodes to candidate tile pairs.

        Tiles are paired if they share a shingle whose nodes pass the size filter and are not known to be connected.
        """
        is_connected_to_leader = (F.col("label") == F.col("leader")).alias("attached")
        nodes = unresolved.select(
            "node", "size", "leader", is_connected_to_leader
        ).distinct()
        tiles = self.stage(
            self._tiled(nodes, "leader", "attached").select("node", "tile")
        )
        entries = flag_label_outliers(unresolved.drop("tile"), "shingle", "label").join(
            tiles, "node"
        )
        aggregations = alias_columns(
            smallest=F.min("size"), largest=F.max("size"), strays=F.bool_or("strays")
        )
        postings = self.stage(entries.groupBy("shingle", "tile").agg(*aggregations))

        candidates = (
            postings.filter("strays").alias("a").join(postings.alias("b"), "shingle")
        )
        for left, right in ("ab", "ba"):
            candidates = candidates.filter(
                100 * F.col(f"{left}.largest")
                >= self.percent * F.col(f"{right}.smallest")
            )
        tile_pairs = candidates.select(
            F.array_distinct(F.sort_array(F.array("a.tile", "b.tile"))).alias("pair")
        ).distinct()
        assignments = tile_pairs.select(
            "pair", F.posexplode("pair").alias("side", "tile")
        ).join(tiles, "tile")
        return assignments.select(
            F.xxhash64("pair").alias("tile"),
            "side",
            "node",
            F.lit(False).alias("leads"),
        )

    def _traverse(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        percent, spanning = self.percent, self.spanning

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, percent, spanning)

        tiled_sets = assignments.join(
            shingle_sets.select("node", "size", "shingles"), "node"
        )
        return tiled_sets.groupBy("tile").applyInArrow(
            find_edges, "tile long, src long, dst long, similarity double"
        )


def _row_key(text_digest: Column) -> Column:
    """Combine the content hash and document id into a non-null join key."""
    return F.concat(
        text_digest,
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )


def _explode_prefixes(shingle_sets: DataFrame) -> DataFrame:
    n_exclusive = (F.col("size") - F.size("shingles")).alias("n_lone")
    prefixes = shingle_sets.select(
        "node",
        "size",
        n_exclusive,
        F.slice("shingles", 1, F.col("prefix")).alias("prefix"),
    )
    return prefixes.select(
        "node", "size", "n_lone", F.explode("prefix").alias("shingle")
    )


def _choose_leaders(shingle_sets: DataFrame) -> DataFrame:
    """Pick each node's leader: the node with the fewest exclusive shingles among those sharing a prefix shingle."""
    prefixes = _explode_prefixes(shingle_sets)
    candidates = prefixes.groupBy("shingle").agg(
        F.min(F.struct("n_lone", "node")).alias("best")
    )
    return (
        join_skewed(prefixes, candidates, ["shingle"])
        .groupBy("node", "size")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _filter_unresolved_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep rows whose shingle spans both multiple tiles and multiple component labels."""
    is_unresolved = (F.min("tile") != F.max("tile")) & (
        F.min("label") != F.max("label")
    )
    unresolved_shingles = (
        prefixes.groupBy("shingle").agg(is_unresolved.alias("apart")).filter("apart")
    )
    return join_skewed(prefixes, unresolved_shingles, ["shingle"], "left_semi")


def _find_tile_edges(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find edges by joining the signature trees of a tile's two sides, or by a self-join if it has only one."""
    tile = tile.sort_by([("leads", "descending"), ("node", "ascending")])
    nodes, sizes, sides = (tile[name].to_numpy() for name in ("node", "size", "side"))
    shingles, counts = flatten_list_array(tile["shingles"])
    bitmaps = signature_tree.token_bitmaps(shingles, counts)
    minhash_order = np.lexsort(
        (sizes, np.minimum.reduceat(shingles, counts_to_offsets(counts)[:-1]))
    )
    rows_by_side = [
        minhash_order[sides[minhash_order] == side] for side in np.unique(sides)
    ]
    trees = [
        signature_tree.build_leaf_level(bitmaps[rows], sizes[rows])
        for rows in rows_by_side
    ]
    src, dst, overlap = signature_tree.find_similar_leaves(trees[0], trees[-1], percent)
    src = rows_by_side[0][src]
    dst = rows_by_side[-1][dst]

    if spanning:
        roots = _connected_components(len(nodes), src, dst)
        src = np.flatnonzero(roots != np.arange(len(nodes)))
        dst = roots[src]
        similarity = pa.nulls(len(src), pa.float64())
    else:
        similarity = overlap / (sizes[src] + sizes[dst] - overlap)
    return pa.table(
        {
            "tile": tile["tile"].take(src),
            "src": nodes[src],
            "dst": nodes[dst],
            "similarity": similarity,
        }
    )


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
