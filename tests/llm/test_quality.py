"""Tests that the quality classifier learns to detect low-quality text and its solver minimizes hinge loss."""

from statistics import fmean

import numpy as np
import pytest

from sheetmill.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    word,
)


def example(n: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair: prose (1) or one of three kinds of low-quality text (0)."""
    text = generate_text(n, 20 + n % 150)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{word(n)} " * 60,
    ]
    return (low_quality_texts[n % 10], 0) if n % 10 < 3 else (text, 1)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_model_trained_on_bounded_sample_classifies_holdout_documents(spark):
    rows = [
        *((n, example(n)[0]) for n in range(800)),
        (800, generate_text(0, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    noisy_labels = [(n, example(n)[1] ^ (n % 97 == 0)) for n in range(500)]
    noisy_labels += [(900, 1), (903, 1), (3, None), (None, 0), (4, 1)]
    docs = documents(spark, rows)
    scored = (
        train_quality_model(docs, labels(spark, noisy_labels), max_rows=300)
        .score(docs)
        .collect()
    )

    assert (
        len(scored) == len(rows)
        and keeps_clashing_columns(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert (
        fmean((scores_by_id[n] >= 0.3) == example(n)[1] for n in range(500, 800))
        >= 0.99
    )
    assert scores_by_id[800] >= 0.3 and scores_by_id[900] == scores_by_id[901]


def test_learns_label_determined_by_single_word(spark, nothing_fits_a_broadcast):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {'spam' * (n % 4 == 0)} {generate_text(1000 + n, 40)}",
        )
        for n in range(800)
    ]
    docs = documents(spark, rows)
    model = train_quality_model(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(500)])
    )
    holdout_rows = model.score(docs.filter("doc_id >= 500")).collect()
    assert (
        fmean((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in holdout_rows)
        >= 0.97
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    model = train_quality_model(docs, labels(spark, known))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 3
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        train_quality_model(empty_df, labels(spark, [(1, 0), (2, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_log_count_ratios_are_positive_for_class_one_and_zero_for_unseen_features():
    assert np.sign(log_count_ratios(np.array([[9, 0, 0], [1, 90, 0]]))).tolist() == [
        -1,
        1,
        0,
    ]


def test_dual_coordinate_descent_finds_maximum_margin():
    feature_indices = [np.array([0])] * 3
    values = [np.array([x]) for x in (2.0, -2.0, 5.0)]
    weights, bias = dual_coordinate_descent(
        feature_indices, values, np.array([1, -1, 1]), 1, cost=100
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)
