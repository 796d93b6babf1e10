"""Build word shingle sets from texts and prune them for a similarity join.

A shingle exclusive to one text cannot contribute to any intersection. Dropping these shingles shrinks the
sets and prunes texts that have too many of them to reach the similarity threshold, which is most of a corpus.
Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_slices,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from sheetmill.llm.words import hash_ngrams, split_words, hash_words
from sheetmill.operators.relational import join_skewed

SHINGLE_WORDS = 5

# Gives about 600,000 shingles per bucket for prose, and at most 2 million for any input.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS_PER_CORE = 16


def shingle_sets(
    texts: pa.Array, n: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word n-gram hashes of each ASCII-lowercased text, and the count per text.

    A text with fewer than n words yields one shingle, and a text with no words yields none.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, n), 0)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(counts_to_offsets(padded_counts)[:-1], word_counts)] = (
        hash_words(words)
    )
    ngrams, ngram_counts = hash_ngrams(padded_hashes, padded_counts, n)
    for text_ngrams in np.split(ngrams, counts_to_offsets(ngram_counts)[1:-1]):
        text_ngrams.sort()
    text_indices = parent_indices(ngram_counts)
    distinct_indices = run_starts(text_indices, ngrams)
    return ngrams[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(texts)
    )


def count_exclusive_shingles(texts: DataFrame, total_bytes: int, n: int) -> DataFrame:
    """Compute ``n_lone``, a lower bound on the number of shingles exclusive to each ``text_hash``.

    Only half of the hash range is counted, which prunes most texts at half the shuffle cost;
    :func:`keep_shared_shingles` counts all shingles of the remaining texts. Shingles are deduplicated within
    each slice before the shuffle, so frequent shingles do not skew their buckets.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS_PER_CORE * cores
    )

    def bucket_shingles(batch: pa.RecordBatch) -> list:
        shingles, sizes = shingle_sets(batch["text"], n)
        is_sampled = shingles >> 63 == 0
        shingles = shingles[is_sampled]
        owners = np.repeat(batch["text_hash"].to_numpy(), sizes)[is_sampled]
        # Collisions in the truncated hash make shingles appear shared, which can only lower the bound.
        keys, owners = _find_exclusive_owners(
            (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF, owners
        )
        starts = run_starts(keys >> 32)
        lengths = np.diff(starts, append=len(keys))
        return [
            keys[starts] >> 32,
            to_list_array(keys.astype(np.int32), lengths),
            to_list_array(owners, lengths),
        ]

    def count_in_bucket(bucket: pa.Table) -> pa.Table:
        _, owners = _find_exclusive_owners(
            flatten_list_array(bucket["keys"])[0],
            flatten_list_array(bucket["holders"])[0],
        )
        text_hashes, counts = np.unique(owners[owners != 0], return_counts=True)
        return pa.table({"text_hash": [text_hashes], "n_lone": [counts]})

    bucketed = map_slices(
        texts.select("text_hash", "text"),
        bucket_shingles,
        "bucket long, keys array<int>, holders array<long>",
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        count_in_bucket, "text_hash array<long>, n_lone array<long>"
    )
    partial_counts = counts.select(F.inline(F.arrays_zip("text_hash", "n_lone")))
    return partial_counts.groupBy("text_hash").agg(F.sum("n_lone").alias("n_lone"))


def build_candidate_sets(texts: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """Return each ``node``'s set ``size`` and ``shingles``. The array is empty if ``n_lone`` rules out any match."""

    def build_sets(batch: pa.RecordBatch) -> list:
        shingles, sizes = shingle_sets(batch["text"], n)
        is_candidate = (
            100 * (sizes - batch["n_lone"].fill_null(0).to_numpy())
            >= threshold_pct * sizes
        )
        return [
            batch["node"],
            sizes,
            to_list_array(
                shingles[np.repeat(is_candidate, sizes)].view(np.int64),
                sizes * is_candidate,
            ),
        ]

    return map_slices(
        texts.select("node", "n_lone", "text"),
        build_sets,
        "node long, size long, shingles array<long>",
    )


def keep_shared_shingles(candidate_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Reduce each set to its shared ``shingles``, rarest first, and drop sets that cannot reach the threshold.

    ``prefix`` is the prefix filter length: similar sets share a shingle within the first ``prefix`` elements of each.
    """
    exploded = candidate_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts = exploded.groupBy("shingle").count().filter(F.col("count") > 1)
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    min_overlap = F.call_function("div", F.col("size") * threshold_pct + 99, F.lit(100))
    return (
        join_skewed(exploded, shared_counts, ["shingle"])
        .groupBy("node", "size")
        .agg(sorted_by_frequency.alias("shingles"))
        .withColumn("prefix", (F.size("shingles") - min_overlap + 1).cast("int"))
        .filter(F.col("prefix") > 0)
    )


def _find_exclusive_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's sole owner, or 0 if it has multiple owners."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = run_starts(keys)
    is_exclusive = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    return keys[starts], owners[starts] * is_exclusive
