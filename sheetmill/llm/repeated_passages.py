"""Deduplicate passages across documents using super-k-mer partitioning, keeping the earliest document's copy.

The method is adapted from k-mer counting (Li et al., "Memory Efficient Minimum Substring Partitioning", 2013),
using words instead of characters. A window's minimiser is the smallest hash among its word n-grams, so
identical windows have the same minimiser. Consecutive windows that share a minimiser form a super-k-mer, which
is shuffled to the minimiser's bucket as one packed string. The windows are then unpacked and sorted, so
they are compared by text rather than by hash.

Four optimisations keep buckets small without affecting the result. Super-k-mers whose minimiser occurs in only
one document are filtered out. Identical ones are deduplicated before bucketing. Frequent n-grams have the lowest
priority as minimisers. Buckets that are still too large are split by window hash.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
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
from sheetmill.llm.columns import content_hash, select_id_and_text, let, named_struct
from sheetmill.llm.words import hash_ngrams, split_words, hash_words
from sheetmill.operators.relational import (
    broadcast_if_small,
    join_skewed,
    alias_columns,
)
from sheetmill.scratch import Stage, stage, staging

WINDOW_WORDS = 50
MINIMISER_WORDS = 10
SUPER_KMERS_PER_BUCKET = 4096

# The sample is only used to rank minimisers. It detects n-grams that occur in roughly 1 in 400 documents or more.
_SAMPLED_DOCUMENTS = 2000
_FREQUENT_IN_SAMPLE = 4
_MAX_FREQUENT = 500_000

# doc_id may not be unique, so the row key includes the text hash.
_ROW_KEY = ["doc_id", "text_hash"]
_WORD_WITH_SPACE = re.compile(r"\s*\S+\s*", re.ASCII)


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    bucket_size: int = SUPER_KMERS_PER_BUCKET,
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched on the original input, before any removal. For each row, returns ``doc_id``, the remaining
    ``text`` with its whitespace preserved, ``n_words``, ``n_removed``, and the ``removed`` word spans (end exclusive).

    Null text is treated as empty. Duplicates within a document, or among rows with the same id, are kept. Rows with
    a null id are returned but excluded from matching. Other columns are ignored; empty input gives empty output.
    """
    keyed_docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    with staging() as stage_temp:
        runs = stage_temp(
            _minimiser_runs(keyed_docs.filter(F.col("doc_id").isNotNull()), window_size)
        )
        super_kmers = stage_temp(
            _pack_super_kmers(keyed_docs, _filter_shared_minimisers(runs), window_size)
        )
        duplicates = _count_windows(
            _assign_buckets(super_kmers, window_size, bucket_size, stage_temp),
            window_size,
        )
        covered_spans = stage(_covered_spans(super_kmers, duplicates, window_size))
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    return map_slices(
        keyed_docs.join(covered_spans.hint("shuffle_hash"), _ROW_KEY, "left"),
        _remove_covered_spans,
        schema,
    )


def _minimiser_runs(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``first`` window offset, the number of ``windows`` and the ``minimiser`` of each super-k-mer.

    Each super-k-mer is capped at ``window_size`` windows, so any two of its windows overlap.
    """
    ngram_size = min(MINIMISER_WORDS, (window_size + 1) // 2)
    frequent_ngrams = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_ngrams(docs, ngram_size)
    )

    def find_runs(batch: pa.RecordBatch) -> list:
        ngram_hashes, ngram_counts = _hash_word_ngrams(batch["text"], ngram_size)
        is_frequent = pc.is_in(ngram_hashes, pa.array(frequent_ngrams.value)).to_numpy(
            zero_copy_only=False
        )
        min_hashes = _sliding_minimum(
            ngram_hashes >> 1 | is_frequent.astype(np.uint64) << 63,
            window_size - ngram_size + 1,
        )
        n_windows = np.maximum(ngram_counts - (window_size - ngram_size), 0)
        minimisers = min_hashes[
            concat_ranges(counts_to_offsets(ngram_counts)[:-1], n_windows)
        ]
        doc_idx = parent_indices(n_windows)

        starts = run_starts(doc_idx, minimisers)
        n_chunks = -(-np.diff(starts, append=len(doc_idx)) // window_size)
        starts = np.repeat(starts, n_chunks) + window_size * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        run_offsets = starts - counts_to_offsets(n_windows)[doc_idx[starts]]
        run_lengths = np.diff(starts, append=len(doc_idx))
        return [
            *batch.select(_ROW_KEY).take(doc_idx[starts]).columns,
            minimisers[starts].view(np.int64),
            run_offsets,
            run_lengths,
        ]

    return map_slices(
        docs,
        find_runs,
        "doc_id long, text_hash long, minimiser long, first int, windows int",
    )


def _hash_word_ngrams(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, counts = split_words(texts)
    return hash_ngrams(hash_words(words), counts, ngram_size)


def _find_frequent_ngrams(docs: DataFrame, ngram_size: int) -> np.ndarray:
    sample = docs.filter(
        F.pmod(F.xxhash64("doc_id"), docs.count() // _SAMPLED_DOCUMENTS + 1) == 0
    ).select("text")
    ngrams = map_slices(
        sample,
        lambda batch: [_hash_word_ngrams(batch["text"], ngram_size)[0].view(np.int64)],
        "gram long",
    )
    counts = (
        ngrams.groupBy("gram").count().filter(F.col("count") >= _FREQUENT_IN_SAMPLE)
    )
    return (
        counts.orderBy(F.desc("count"), "gram")
        .limit(_MAX_FREQUENT)
        .toArrow()["gram"]
        .to_numpy()
        .view(np.uint64)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _filter_shared_minimisers(runs: DataFrame) -> DataFrame:
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    return join_skewed(runs, shared_minimisers, ["minimiser"], "left_semi")


def _pack_super_kmers(docs: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Concatenate each super-k-mer's words into a ``packed`` string and add its content hash as ``address``."""

    def pack_batch(batch: pa.RecordBatch) -> list:
        words, counts = split_words(batch["text"])
        (run_offsets, n_runs), (run_lengths, _) = flatten_list_array(
            batch["first"]
        ), flatten_list_array(batch["windows"])
        doc_idx = parent_indices(n_runs)
        n_words = run_lengths + window_size - 1
        packed = pc.binary_join(
            to_list_array(
                words.take(
                    concat_ranges(
                        counts_to_offsets(counts)[doc_idx] + run_offsets, n_words
                    )
                ),
                n_words,
            ),
            " ",
        )
        return [
            *batch.select(_ROW_KEY).take(doc_idx).columns,
            run_offsets,
            batch["minimiser"].flatten(),
            packed,
        ]

    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "windows", "minimiser")))
    runs_by_doc = runs.groupBy(*_ROW_KEY).agg(sorted_runs.alias("runs"))
    runs_by_doc = runs_by_doc.select(
        *_ROW_KEY, "runs.first", "runs.windows", "runs.minimiser"
    )
    schema = "doc_id long, text_hash long, first int, minimiser long, packed string"
    packed = map_slices(
        docs.join(runs_by_doc.hint("shuffle_hash"), _ROW_KEY), pack_batch, schema
    )
    return packed.withColumn("address", content_hash("packed"))


def _extract_windows(window_size: int) -> Column:
    """Return the windows of a packed string, each with its ``offset`` and its hash-assigned sub-bucket, ``part``."""

    def build_window(words: Column, offset: Column) -> Column:
        window_text = F.array_join(F.slice(words, offset + 1, window_size), " ")
        return let(
            window_text,
            lambda text: named_struct(
                offset=offset, words=text, part=F.pmod(F.xxhash64(text), F.col("parts"))
            ),
        )

    def unpack_windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - window_size),
            lambda offset: build_window(words, offset),
        )

    return let(F.split("packed", " "), unpack_windows)


def _assign_buckets(
    super_kmers: DataFrame, window_size: int, bucket_size: int, stage_temp: Stage
) -> DataFrame:
    """Repartition distinct packed strings, with their min and max doc ids, by minimiser, splitting oversized buckets."""
    split_counts = super_kmers.groupBy("minimiser").agg(
        F.ceil(F.count_distinct("address") / bucket_size).alias("parts")
    )
    skewed_minimisers = broadcast_if_small(
        stage_temp(split_counts.filter(F.col("parts") > 1))
    )
    sub_buckets = F.when(
        F.col("parts") > 1, F.array_distinct(_extract_windows(window_size)["part"])
    ).otherwise(F.lit([0]))
    # Unpacking greatly expands the data, so set the partition count to stop AQE from coalescing small partitions.
    n_partitions = int(
        super_kmers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        super_kmers.groupBy("minimiser", "address", "packed")
        .agg(*alias_columns(earliest=F.min("doc_id"), latest=F.max("doc_id")))
        .join(skewed_minimisers, "minimiser", "left")
        .fillna(1, "parts")
        .withColumn("bucket", F.explode(sub_buckets))
        .repartition(n_partitions, "minimiser", "bucket")
    )


def _count_windows(buckets: DataFrame, window_size: int) -> DataFrame:
    """For each packed string, return the offsets of its duplicate windows and the smallest doc id containing each."""
    by_window_text = Window.partitionBy("minimiser", "bucket", "words")
    return (
        buckets.select(
            "minimiser",
            "bucket",
            "address",
            "earliest",
            "latest",
            F.inline(_extract_windows(window_size)),
        )
        .filter(F.col("part") == F.col("bucket"))
        .withColumn("keeper", F.min("earliest").over(by_window_text))
        .filter(F.col("keeper") < F.col("latest"))
        .groupBy("minimiser", "bucket", "address")
        .agg(F.collect_list(F.struct("offset", "keeper")).alias("repeats"))
    )


def _covered_spans(
    super_kmers: DataFrame, duplicates: DataFrame, window_size: int
) -> DataFrame:
    duplicate_offsets = F.filter(
        "repeats", lambda duplicate: duplicate.keeper < F.col("doc_id")
    )["offset"]
    span = named_struct(
        start=F.col("first") + F.array_min(duplicate_offsets),
        end=F.col("first") + F.array_max(duplicate_offsets) + window_size,
    )
    with_duplicates = super_kmers.join(duplicates, "address").filter(
        F.size(duplicate_offsets) > 0
    )
    return with_duplicates.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("covered")
    )


def _remove_covered_spans(batch: pa.RecordBatch) -> list:
    has_duplicates = batch["covered"].is_valid()
    removed_spans = [
        _merge_spans(spans or []) for spans in batch["covered"].to_pylist()
    ]
    deduped_texts = [
        _remove_word_spans(text, spans)
        for text, spans in zip(
            batch["text"].filter(has_duplicates), filter(None, removed_spans)
        )
    ]
    texts = pc.replace_with_mask(
        batch["text"], has_duplicates, pa.array(deduped_texts, batch["text"].type)
    )
    n_removed = [
        sum(span["end"] - span["start"] for span in spans) for spans in removed_spans
    ]
    return [
        batch["doc_id"],
        texts,
        split_words(batch["text"])[1],
        n_removed,
        pa.array(removed_spans, batch["covered"].type),
    ]


def _merge_spans(sorted_spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_word_spans(text: pa.Scalar, spans: list[dict]) -> str:
    words = _WORD_WITH_SPACE.findall(text.as_py())
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return "".join(words)
