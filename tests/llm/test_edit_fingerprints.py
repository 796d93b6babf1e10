"""Test that fingerprint similarity tracks edit distance and that verification returns the exact distance."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sheetmill.llm.edit_fingerprints import (
    BANDS,
    as_hex,
    fingerprint,
    fingerprint_similarity,
    count_shared_bands,
    bounded_edit_distance,
)
from tests.llm.corpus import add_typos, generate_text


def compare_fingerprints(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    df = df.select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")
    )
    return df.select(
        fingerprint_similarity(df.a, df.b),
        count_shared_bands(df.a, df.b),
        as_hex(df.a),
        as_hex(df.b),
    ).collect()


def test_similarity_decreases_with_edit_distance(spark):
    texts = [generate_text(n, 300) for n in range(30)]
    pairs = [
        (text, add_typos(text, n, n_edits))
        for n_edits in (0, 1, 10, 100)
        for n, text in enumerate(texts)
    ]
    results = compare_fingerprints(spark, pairs + list(zip(texts, reversed(texts))))
    means = [
        fmean(row[0] for row in results[start : start + 30])
        for start in range(0, 150, 30)
    ]
    assert (
        means[0] == 1
        and means[1] > 0.95
        and means[4] < 0.15
        and means == sorted(means, reverse=True)
    )
    for similarity, shared_bands, hex_a, hex_b in results:
        assert similarity == pytest.approx(
            fmean(a == b for a, b in zip(bytes.fromhex(hex_a), bytes.fromhex(hex_b)))
        )
        assert shared_bands == sum(
            hex_a[n : n + 16] == hex_b[n : n + 16] for n in range(0, 16 * BANDS, 16)
        )


def test_fingerprint_covers_entire_text_and_treats_null_as_empty(spark):
    text = generate_text(0, 300_000)
    changed_suffix, shifted, null_vs_empty, single_char = compare_fingerprints(
        spark,
        [
            (text, text[: len(text) // 2] + generate_text(1, 150_000)),
            (text, "X" + text),
            (None, ""),
            ("😀", "a"),
        ],
    )
    assert (
        changed_suffix[0] == pytest.approx(0.54, abs=0.08)
        and shifted[0] > 0.85
        and null_vs_empty[0] == 1
        and single_char[0] < 0.1
    )


def test_long_text_remains_similar_after_prepending_header(spark):
    text = generate_text(0, 60_000)[:500_000]
    header = generate_text(1, 40)[:200]
    ((similarity, shared_bands, _, _),) = compare_fingerprints(
        spark, [(text, header + text)]
    )
    assert similarity > 0.5 and shared_bands > 0


def test_bounded_edit_distance_is_exact_within_threshold(spark):
    pairs = [
        ("a" * 100, "a" * 100),
        ("a" * 100, "a" * 95),
        ("a" * 100, "a" * 94),
        ("", ""),
        ("", "a"),
        (None, "a"),
    ]
    distances = spark.createDataFrame(pairs, "a string, b string").select(
        bounded_edit_distance(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in distances.collect()] == [0, 5, None, 0, None, None]
