"""Tests that Poisson resampling matches the target shares and the shuffle order is independent of partitioning."""

import math
from collections import Counter
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from sheetmill.llm.mixing import mix_sources, repetition_rates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, keeps_clashing_columns


@pytest.fixture(scope="module")
def skewed(spark):
    source = F.when(F.col("id") < 16_000, "hot").when(F.col("id") < 20_000, "cold")
    return spark.range(21_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def test_source_shares_match_weights_with_poisson_copy_counts(skewed):
    rows = mix_sources(skewed, {"hot": 3, "cold": 4}).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"hot": 9000, "cold": 12_000}, rel=0.04)
    copies = Counter(row.doc_id for row in rows)
    histogram = Counter(copies[doc_id] for doc_id in range(16_000, 20_000))
    for count in range(8):
        assert histogram[count] / 4000 == pytest.approx(
            math.exp(-3) * 3**count / math.factorial(count), abs=0.02
        )
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, n) for doc_id in copies for n in range(copies[doc_id])
    }


def test_default_shares_are_proportional_to_sqrt_of_source_size(skewed):
    shares = {row.source: row.share for row in repetition_rates(skewed).collect()}
    assert shares == pytest.approx({"hot": 4 / 7, "cold": 2 / 7, None: 1 / 7})


def test_order_is_shuffled_and_depends_only_on_seed(skewed):
    def collect_doc_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    baseline = collect_doc_ids(skewed, 0)
    assert (
        baseline
        == collect_doc_ids(skewed.repartition(5), 0)
        != collect_doc_ids(skewed, 1)
    )
    assert fmean(a < b for a, b in zip(baseline, baseline[1:])) == pytest.approx(
        0.5, abs=0.02
    )


def test_copy_counts_are_poisson_at_rates_that_underflow_exp(skewed):
    copies = [
        row["count"]
        for row in mix_sources(skewed.limit(200), epochs=2500)
        .groupBy("doc_id")
        .count()
        .collect()
    ]
    assert fmean(copies) == pytest.approx(2500, rel=0.01) and pvariance(
        copies
    ) == pytest.approx(2500, rel=0.3)


def test_samples_edge_case_rows(spark, nothing_fits_a_broadcast):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 200_000)]
    sources = ["empty", "empty", *[None] * (len(rows) - 2)]
    mixed = mix_sources(documents(spark, rows, source=sources), epochs=20).collect()
    assert {(row.doc_id, row.text) for row in mixed} == set(
        rows
    ) and keeps_clashing_columns(mixed)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty_df = documents(spark, [], source=[])
    assert mix_sources(empty_df).count() == 0
    with pytest.raises(ValueError, match="weights"):
        mix_sources(empty_df, {"a": -1})
