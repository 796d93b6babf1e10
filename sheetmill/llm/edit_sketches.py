"""Find candidate groups of texts that may be within an edit distance threshold, with no false negatives.

A text's sketch is a bitmap in which each character q-gram flips one bit. An edit removes at most q of the
q-grams and adds at most q, so k edits change at most 2qk bits, regardless of edit positions or hash collisions.

Texts are binned by length (``shelf``), with bins wide enough that matching texts fall in the same or adjacent bins.
Each text is also replicated to the next bin up (``guest``). Within a bin, all sketches of texts with compatible
lengths are compared, in tiles of bounded size. The cost is quadratic in the bin size, but a comparison takes only
one machine word for every few dozen characters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.batches import map_slices, splitmix64
from sheetmill.llm.classes import with_roots
from sheetmill.operators.relational import alias_columns

# Unrelated sketches differ in about half their bits; near-duplicates differ in at most one bit out of this many.
_BITS_PER_FLIP = 3
_SPARE_WORDS = 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Fixed per-sketch overhead in bytes, which bounds the number of pairs in a tile of short texts.
_SKETCH_WEIGHT = 256

# The words compared in one block should fit in a CPU core's cache.
_WORDS_PER_BLOCK = 1 << 16


def find_candidate_groups(
    nodes: DataFrame, roots: DataFrame, max_share: float, tile_bytes: int
) -> DataFrame:
    """Return ``bucket``, ``node``, ``length`` and ``root``. Near-duplicates with different roots share a bucket."""

    def group_candidates(tiles: pa.Table) -> pa.Table:
        return _group_by_sketch(tiles, max_share)

    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    assignments = (
        with_roots(_compute_sketches(nodes, max_share, tile_bytes), roots)
        .withColumns(
            {
                "tile": tile,
                "partner": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
            }
        )
        .withColumn("meeting", F.sort_array(F.array("tile", "partner")))
    )
    # Tile pairs are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = (
        assignments.drop("tiles", "partner")
        .repartition(num_partitions, "shelf", "meeting")
        .groupBy("shelf", "meeting")
    )
    return tile_pairs.applyInArrow(
        group_candidates, "bucket long, node long, length int, root long"
    ).distinct()


def sketch(text: str, max_length: int, max_share: float) -> np.ndarray:
    """Compute a text's sketch as 64-bit words, sized for a bin of texts with at most ``max_length`` characters."""
    q = _choose_ngram_size(max_length)
    num_bits = 64 * _words(max_length, max_share)
    code_points = np.frombuffer(
        (text + " " * (q - 1)).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    hashes = np.zeros(len(text), np.uint64)
    for shift in range(q):
        hashes += code_points[shift : shift + len(text)]
        hashes *= _MULTIPLIER
    # Add the occurrence number to repeated q-grams so that their bit flips do not cancel out.
    hashes = np.sort((hashes >> 32).astype(np.uint32))
    positions = np.arange(len(text), dtype=np.uint32)
    hashes[1:] += positions[1:] - np.maximum.accumulate(
        positions[1:] * (hashes[1:] != hashes[:-1])
    )
    flip_counts = np.bincount(
        ((hashes * _MULTIPLIER >> 32) * num_bits >> 32).view(np.int64),
        minlength=num_bits,
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def max_hamming_distance(edits: int, max_length: int) -> int:
    """Return the maximum Hamming distance between sketches in one length bin whose texts are ``edits`` edits apart."""
    return 2 * _choose_ngram_size(max_length) * edits


def _choose_ngram_size(max_length: int) -> int:
    """Choose a larger n-gram size for longer texts, as unrelated texts would otherwise share most of their n-grams."""
    return max(4, (max_length.bit_length() - 2) // 2)


def _words(max_length: int, max_share: float) -> int:
    return (
        _BITS_PER_FLIP
        * max_hamming_distance(int(max_length * max_share), max_length)
        // 64
        + _SPARE_WORDS
    )


def _compute_sketches(nodes: DataFrame, max_share: float, tile_bytes: int) -> DataFrame:
    """Compute each node's ``sketch`` for its own length bin (``shelf``) and as a replica (``guest``) in the next.

    ``tiles`` holds the number of tiles in the bin.
    """

    def sketch_batch(batch: pa.RecordBatch) -> list:
        texts = zip(batch["text"].to_pylist(), batch["longest"].to_pylist())
        sketches = [
            sketch(text, max_length, max_share).tobytes() for text, max_length in texts
        ]
        bin_bytes = batch["count"].to_numpy() * [
            len(bitmap) + _SKETCH_WEIGHT for bitmap in sketches
        ]
        passthrough = batch.select(["shelf", "longest", "guest", "node", "length"])
        return [*passthrough.columns, bin_bytes // tile_bytes + 1, sketches]

    # The margin prevents rounding errors from placing near-duplicates two bins apart.
    log_bin_width = 0.001 - math.log1p(-max_share) if max_share < 1 else math.inf
    binned = nodes.select(
        "node", "length", "text", F.explode(F.lit([False, True])).alias("guest")
    )
    binned = binned.withColumn(
        "shelf", F.floor(F.log1p("length") / log_bin_width) + F.col("guest").cast("int")
    )
    bin_stats = binned.groupBy("shelf").agg(
        *alias_columns(longest=F.max("length"), count=F.count("*"))
    )
    schema = "shelf long, longest int, guest boolean, node long, length int, tiles long, sketch binary"
    return map_slices(
        binned.join(F.broadcast(bin_stats), "shelf"), sketch_batch, schema
    )


def _group_by_sketch(tiles: pa.Table, max_share: float) -> pa.Table:
    """Transitively group nodes with similar sketches and different roots, within one ``tile`` or across two."""
    tiles = tiles.sort_by("length")
    nodes, lengths, roots, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "length", "root", "tile")
    )
    sketches = np.frombuffer(b"".join(tiles["sketch"].to_pylist()), np.uint64).reshape(
        len(tiles), -1
    )
    max_edits = (lengths * max_share).astype(np.int64)
    min_rows = np.searchsorted(lengths, lengths - max_edits)
    thresholds = max_hamming_distance(max_edits, tiles["longest"][0].as_py())
    is_primary = ~tiles["guest"].to_numpy()
    unique_tile_ids = np.unique(tile_ids)

    labels = np.arange(len(tiles))
    for tile_id, other_tile_id in zip(unique_tile_ids, unique_tile_ids[::-1]):
        rows = np.flatnonzero(is_primary & (tile_ids == tile_id))
        other_rows = np.flatnonzero(tile_ids == other_tile_id)
        for row, neighbours in _find_hamming_neighbours(
            sketches, rows, other_rows, min_rows, thresholds
        ):
            neighbours = neighbours[
                (roots[neighbours] != roots[row]) & (labels[neighbours] != labels[row])
            ]
            if neighbours.size:
                labels[np.isin(labels, labels[neighbours])] = labels[row]

    buckets = np.zeros(len(tiles), np.int64)
    np.bitwise_xor.at(buckets, labels, splitmix64(nodes).view(np.int64))
    members = pa.table(
        {"bucket": buckets[labels], "node": nodes, "length": lengths, "root": roots}
    )
    return members.filter(np.bincount(labels)[labels] > 1)


def _find_hamming_neighbours(
    sketches: np.ndarray,
    rows: np.ndarray,
    other_rows: np.ndarray,
    min_rows: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row that has neighbours, with the ``other_rows`` within its Hamming distance threshold.

    Only indices in ``[min_rows[row], row)`` are considered.
    """
    words = np.ascontiguousarray(sketches[other_rows].T)
    block_size = max(_WORDS_PER_BLOCK // max(len(other_rows), 1), 1)
    for start in range(0, len(rows), block_size):
        block = rows[start : start + block_size]
        low, high = np.searchsorted(other_rows, [min_rows[block[0]], block[-1]])
        candidates = other_rows[low:high]
        is_neighbour = (
            _hamming_distances(sketches[block].T, words[:, low:high])
            <= thresholds[block, None]
        )
        is_neighbour &= (min_rows[block, None] <= candidates) & (
            candidates < block[:, None]
        )
        for i in np.flatnonzero(is_neighbour.any(axis=1)):
            yield block[i], candidates[is_neighbour[i]]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the columns of two matrices of 64-bit words."""
    shape = (left.shape[1], right.shape[1])
    distances = np.zeros(shape, np.min_scalar_type(64 * len(left)))
    differences = np.empty(shape, np.uint64)
    counts = np.empty(shape, np.uint8)
    for left_words, right_words in zip(left[:, :, None], right):
        distances += np.bitwise_count(
            np.bitwise_xor(left_words, right_words, out=differences), out=counts
        )
    return distances
