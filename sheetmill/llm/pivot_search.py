"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

As in iDistance (Jagadish et al., 2005), each vector is keyed by its nearest pivot and its distance to it.
Vectors are range-partitioned on that key into shards of bounded size, so a skewed pivot spans several
shards. A distance range around a pivot is an annulus, and the triangle inequality gives an upper bound on
a query's score within it. A query searches its home shard first, then only the shards whose bound is at
least its k-th score. Within a shard, annuli are scanned in descending bound order until the rest can be pruned.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.llm import annuli
from sheetmill.operators.relational import broadcast_if_small, alias_columns
from sheetmill.scratch import stage, staging

VECTORS_PER_SHARD = 8192
QUERIES_PER_TASK = 2048
MAX_PIVOTS = 1024
MAX_SAMPLED_COMPONENTS = 1 << 21

_SAMPLED_PER_PIVOT, _LLOYD_STEPS = 16, 5
_DISTANCES_AT_ONCE = 1 << 21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    doubles = vector.cast("array<double>")
    return F.when(
        F.forall(doubles, lambda x: F.abs(x) < math.inf),
        F.transform(doubles, lambda x: F.floor(x * scale)),
    )


class ShardRouter:
    """Routes each ``query`` to the shards that must be searched for its ``vector``.

    A segment is the set of one pivot's vectors in one shard, summarised by its ``inner`` and ``outer`` radius
    and its maximum norm, ``longest``. Pivots are pruned map-side first, so a query is joined only to the
    segments of the remaining pivots. This requires sending one row of statistics per pivot to every task.
    """

    def __init__(self, pivots: Broadcast, segments: DataFrame):
        bound_aggs = alias_columns(
            inner=F.min("inner"), outer=F.max("outer"), longest=F.max("longest")
        )
        cells = segments.groupBy("pivot").agg(*bound_aggs).toArrow()
        self.cells = {name: cells[name].to_numpy() for name in cells.column_names}
        self.pivots = pivots
        self.segments = broadcast_if_small(segments)

    def homes(self, queries: DataFrame) -> DataFrame:
        """Return each query's home ``shard``, where it would be indexed. Ties are broken by hash to balance load."""

        def nearest_pivot_mask(
            batch: pa.RecordBatch, norms: np.ndarray, distances: np.ndarray
        ) -> np.ndarray:
            return distances == distances.min(axis=1, keepdims=True, initial=np.inf)

        home_shard = F.min(F.struct("gap", F.xxhash64("query", "shard"), "shard"))[
            "shard"
        ]
        return (
            self._segments_of(queries.select("query", "vector"), nearest_pivot_mask)
            .groupBy("query")
            .agg(home_shard.alias("shard"))
        )

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Return each ``shard`` whose score bound is at least the query's ``to_beat``, or all shards if that is null."""
        cells = self.cells

        def candidate_pivot_mask(
            batch: pa.RecordBatch, norms: np.ndarray, distances: np.ndarray
        ) -> np.ndarray:
            gaps = np.maximum(
                distances - cells["outer"], cells["inner"] - distances
            ).clip(0)
            thresholds = (
                batch["to_beat"]
                .cast(pa.float64(), safe=False)
                .fill_null(-np.inf)
                .to_numpy()
            )
            return (
                annuli.score_upper_bound(norms[:, None], cells["longest"], gaps)
                >= thresholds[:, None]
            )

        query_segments = self._segments_of(
            queries.select("query", "to_beat", "vector"), candidate_pivot_mask
        )
        upper_bound = annuli.score_upper_bound(
            F.col("norm"), F.col("longest"), F.col("gap")
        )
        candidates = query_segments.filter(
            F.col("to_beat").isNull() | (upper_bound >= F.col("to_beat"))
        )
        return candidates.select("query", "shard", "to_beat").distinct()

    def _segments_of(
        self, queries: DataFrame, pivot_mask_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Join each query to its selected pivots' segments, adding its ``norm`` and its radial ``gap`` to each."""
        pivots = self.pivots
        nonempty_pivot_ids = self.cells["pivot"]

        def select_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, vectors, distances in _with_distances(
                batches, pivots.value[nonempty_pivot_ids]
            ):
                norms = annuli.norms(vectors)
                row_idx, pivot_idx = np.nonzero(pivot_mask_fn(batch, norms, distances))
                query_rows = batch.drop_columns("vector").take(row_idx)
                new_columns = [
                    norms[row_idx],
                    nonempty_pivot_ids[pivot_idx],
                    distances[row_idx, pivot_idx],
                ]
                yield pa.record_batch(
                    [*query_rows.columns, *new_columns],
                    names=[*query_rows.column_names, "norm", "pivot", "distance"],
                )

        schema = f"{queries.drop('vector').schema.toDDL()}, norm double, pivot int, distance double"
        gap = F.greatest(
            F.col("distance") - F.col("outer"),
            F.col("inner") - F.col("distance"),
            F.lit(0.0),
        )
        return (
            queries.mapInArrow(select_pivots, schema)
            .join(self.segments, "pivot")
            .withColumn("gap", gap)
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of ``pivots`` and ``entries``, which hold each vector's ``pivot``, ``distance``, ``norm`` and ``shard``."""

    pivots: Broadcast
    entries: DataFrame

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the top-k vectors for each (``query_id``, ``vector``) row, excluding vectors with the query's id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller id. If
        there are fewer than k candidates, all are returned. Invalid queries are dropped as in :func:`build_index`,
        and duplicate queries each get their own results. Other columns are ignored.
        """
        with staging() as stage_temp:
            valid_queries = _filter_valid_vectors(queries, "query_id").withColumn(
                "query", F.monotonically_increasing_id()
            )
            valid_queries = stage_temp(valid_queries)
            n_blocks = valid_queries.count() // QUERIES_PER_TASK + 1
            bound_aggs = alias_columns(
                inner=F.min("distance"), outer=F.max("distance"), longest=F.max("norm")
            )
            router = ShardRouter(
                self.pivots,
                stage_temp(self.entries.groupBy("pivot", "shard").agg(*bound_aggs)),
            )

            home_shards = stage_temp(router.homes(valid_queries))
            probes = home_shards.withColumn("to_beat", F.lit(None).cast("long")).join(
                valid_queries, "query"
            )
            home_results = stage_temp(self._search_shards(probes, k, n_blocks))

            kth_scores = home_results.groupBy("query").agg(
                F.when(F.count("*") == k, F.min("score")).alias("to_beat")
            )
            candidate_shards = router.within_reach(
                valid_queries.join(kth_scores, "query", "left")
            )
            probes = stage_temp(
                candidate_shards.join(home_shards, ["query", "shard"], "left_anti")
            ).join(valid_queries, "query")
            results = home_results.unionByName(self._search_shards(probes, k, n_blocks))

            rank = F.row_number().over(
                Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
            )
            return stage(
                results.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(F.col("rank") <= k)
            )

    def _search_shards(self, probes: DataFrame, k: int, n_blocks: int) -> DataFrame:
        """Cogroup each shard with the queries routed to it and search it once per query block."""
        pivots = self.pivots

        def search_group(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return annuli.search_shard(queries, shard, pivots.value, k)

        probes = probes.withColumn("block", F.pmod(F.xxhash64("query"), n_blocks))
        shard_blocks = probes.select(
            *alias_columns(at=F.col("shard"), for_block=F.col("block"))
        ).distinct()
        replicated_entries = self.entries.withColumnRenamed("shard", "at").join(
            shard_blocks, "at"
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            replicated_entries.groupBy("at", "for_block")
        )
        return cogrouped.applyInArrow(
            search_group, "query long, query_id long, vec_id long, score long"
        )


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = VECTORS_PER_SHARD,
    max_pivots: int = MAX_PIVOTS,
    max_sampled_components: int = MAX_SAMPLED_COMPONENTS,
) -> PivotIndex:
    """Build an index from rows with a ``vec_id`` and an integer ``vector``.

    The pivots are the k-means centroids of a sample capped at roughly ``max_sampled_components`` components.
    They affect only how much a search can prune, never its results.

    A row is dropped if its id, its vector or any component is null, or if the vector's squared norm would
    overflow a long. Short vectors are zero-padded, and duplicate rows are indexed separately.
    Other columns are ignored. An index built from an empty table returns no results.
    """
    with staging() as stage_temp:
        # Stage the rows: they are read three times, and the per-component expressions run without codegen.
        valid_vectors = stage_temp(_filter_valid_vectors(vectors, "vec_id"))
        n_rows, n_dims = valid_vectors.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        n_pivots = min(math.isqrt(n_rows), max_pivots)
        sample_size = min(
            _SAMPLED_PER_PIVOT * n_pivots, max_sampled_components // n_dims + 1
        )
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(sample_size)
            .toArrow()
        )
        centroids = _k_means(
            annuli.to_padded_matrix(sample["vector"], n_dims).astype(float), n_pivots
        )
        pivots = vectors.sparkSession.sparkContext.broadcast(centroids)

        keyed_vectors = stage_temp(
            _assign_nearest_pivot(valid_vectors, pivots).withColumn(
                "arrival", F.monotonically_increasing_id()
            )
        )
        shards = keyed_vectors.repartitionByRange(
            n_rows // shard_size + 1, "pivot", "distance", "arrival"
        )
        return PivotIndex(
            pivots,
            stage(shards.withColumn("shard", F.spark_partition_id()).drop("arrival")),
        )


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    # Filters on generator output are not pushed down, so explode ensures a computed vector is evaluated only once.
    vector = F.explode(F.array(F.col("vector").cast("array<long>")))
    typed = df.select(F.col(key).cast("long").alias(key), vector.alias("vector"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(F.col(key).isNotNull() & (squared_norm < 2.0**63))


def _assign_nearest_pivot(df: DataFrame, pivots: Broadcast) -> DataFrame:
    """Add each vector's nearest ``pivot``, its ``distance`` to that pivot, and its ``norm``."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, distances in _with_distances(batches, pivots.value):
            new_columns = [
                distances.argmin(axis=1).astype(np.int32),
                distances.min(axis=1),
                annuli.norms(vectors),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                names=[*batch.column_names, "pivot", "distance", "norm"],
            )

    return df.mapInArrow(
        assign_pivots,
        "vec_id long, vector array<long>, pivot int, distance double, norm double",
    )


def _with_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple]:
    """Yield size-limited chunks of the batches, each with its vectors and their distances to all pivots."""
    chunk_size = _DISTANCES_AT_ONCE // max(pivots.shape) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = annuli.to_padded_matrix(chunk["vector"]).astype(float)
            yield chunk, vectors, annuli.distances(vectors, pivots)


def _k_means(sample: np.ndarray, k: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:k]
    for _ in range(_LLOYD_STEPS):
        chunks = np.array_split(sample, len(sample) * k // _DISTANCES_AT_ONCE + 1)
        assignments = np.concatenate(
            [annuli.distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.stack(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
