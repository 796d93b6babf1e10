"""NBSVM quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), trained as in Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008). The ratios are computed over all labelled documents; only coordinate
descent runs on a bounded sample. Features include both word n-grams and word-shape n-grams, so that
low-quality text is detected even when its words are out of vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.llm import ngram_features
from sheetmill.llm.batches import (
    to_list_array,
    map_text,
    parent_indices,
    returning_memory,
    iter_slices,
)
from sheetmill.llm.columns import select_id_and_text, text_or_empty
from sheetmill.llm.ngram_features import N_FEATURES
from sheetmill.operators.relational import broadcast_if_small
from sheetmill.scratch import staging

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_FEATURES = 8_000_000

_VALIDATION_STRIDE = 4
_MAX_EPOCHS, _TOLERANCE = 30, 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model that predicts the log-odds of label 1 from a text's n-gram features."""

    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1]: the estimated probability of label 1, computed from the full text alone.

        Null text is scored as an empty string. All rows and columns are kept; an existing ``score`` is overwritten.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, counts = ngram_features.extract_features(texts)
            weighted_values = weights.value[
                features
            ] * ngram_features.normalized_feature_values(features, counts)
            return pa.array(
                _sigmoid(
                    np.bincount(parent_indices(counts), weighted_values, len(counts))
                    + bias
                )
            )

        return docs.withColumn(
            "score", map_text(text_or_empty(), predict_proba, "double")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    costs: Sequence[float] = (0.1, 1, 10),
    max_rows: int = MAX_SAMPLE_ROWS,
    max_features: int = MAX_SAMPLE_FEATURES,
) -> QualityModel:
    """Train a model on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    The hinge loss is minimised on a hash-ordered sample of at most ``max_rows`` documents with at most
    ``max_features`` active features in total. The SVM cost parameter (C) is the smallest value in ``costs``
    whose error on a held-out validation split is close to the lowest.

    Labels with a null id or value are ignored. Multiple labels for one id are resolved by majority vote, with
    ties going to 1. Null text is treated as empty, and duplicate documents are counted separately. If either
    class is missing, as with an empty table, the model predicts the smoothed prior of label 1 for every text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    with staging() as stage_temp:
        majority_labels = stage_temp(
            valid_labels.groupBy("doc_id").agg(
                (F.avg("label") >= 0.5).cast("int").alias("label")
            )
        )
        texts = select_id_and_text(docs)
        labelled_docs = texts.join(broadcast_if_small(majority_labels), "doc_id")
        feature_counts = docs.sparkSession.sparkContext.broadcast(
            _count_features_by_class(labelled_docs)
        )

        def fit_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with returning_memory():
                weights, bias = _fit_calibrated_model(
                    list(batches), feature_counts.value, costs
                )
            yield pa.record_batch({"weights": [weights], "bias": [bias]})

        sample = _sample_training_data(
            texts, labelled_docs.drop("text"), max_rows, max_features
        )
        model_params = sample.mapInArrow(
            fit_model, "weights array<double>, bias double"
        ).toArrow()
    feature_counts.destroy()
    if not len(model_params):
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    return QualityModel(
        model_params["weights"][0].values.to_numpy(), model_params["bias"][0].as_py()
    )


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_features: int
) -> DataFrame:
    """Return the ``features`` and ``label`` of each sampled document, in a single partition."""
    sampled_labels = (
        labels.distinct()
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    features = map_text(
        F.col("text"),
        lambda text_batch: to_list_array(*ngram_features.extract_features(text_batch)),
        "array<int>",
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "draw", "label", features.alias("features")
    )
    cumulative_window = Window.orderBy("draw", "features").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = {
        "n": F.count("*").over(cumulative_window),
        "total": F.sum(F.size("features")).over(cumulative_window),
    }
    with_totals = sample.distinct().withColumns(running_totals)
    return with_totals.filter(
        (F.col("n") <= max_rows) & (F.col("total") <= max_features)
    ).select("features", "label")


def _count_features_by_class(labelled_docs: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per class. Counts are pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * N_FEATURES, np.int64)
        with returning_memory():
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    features, counts = ngram_features.extract_features(
                        batch["text"][row_slice]
                    )
                    np.add.at(
                        totals,
                        np.repeat(batch["label"][row_slice].to_numpy(), counts)
                        * N_FEATURES
                        + features,
                        1,
                    )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    doc_freqs = (
        labelled_docs.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        doc_freqs["cell"].to_numpy(), doc_freqs["n"].to_numpy(), 2 * N_FEATURES
    ).reshape(2, N_FEATURES)


def log_count_ratios(feature_counts: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio of class 1 to class 0.

    Smoothing is proportional to class size, so that unseen features have a log ratio of 0.
    """
    class_totals = feature_counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = (
        feature_counts / class_totals + 2 / class_totals.sum()
    )
    return np.log(positive_freqs / negative_freqs)


def dual_coordinate_descent(
    feature_ids: list[np.ndarray],
    values: list[np.ndarray],
    signed_labels: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = [0.0] * len(feature_ids)
    hessian_diag = [float(x @ x) + 1 for x in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(feature_ids)):
            gradient = (
                signed_labels[i] * (weights[feature_ids[i]] @ values[i] + bias) - 1
            )
            alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if alpha != alphas[i]:
                step, alphas[i], max_violation = (
                    (alpha - alphas[i]) * signed_labels[i],
                    alpha,
                    max(max_violation, abs(gradient)),
                )
                weights[feature_ids[i]] += step * values[i]
                bias += step
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_calibrated_model(
    sample: list[pa.RecordBatch], feature_counts: np.ndarray, costs: Sequence[float]
) -> tuple[np.ndarray, float]:
    """Fit an NBSVM and return its weights and bias, calibrated to produce log-odds."""
    feature_ids = [
        row.values.to_numpy() for batch in sample for row in batch["features"]
    ]
    labels = np.array(
        [label for batch in sample for label in batch["label"].to_pylist()]
    )
    if len(set(labels)) < 2:
        return np.zeros(N_FEATURES), float(
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        )
    cost, slope, intercept = _tune_and_calibrate(
        feature_ids, labels, feature_counts, costs
    )
    weights, bias = _fit_nbsvm(feature_ids, labels, feature_counts, cost)
    return slope * weights, slope * bias + intercept


def _tune_and_calibrate(
    feature_ids: list[np.ndarray],
    labels: np.ndarray,
    feature_counts: np.ndarray,
    costs: Sequence[float],
) -> tuple[float, float, float]:
    """Use a validation split to select the cost and fit the slope and intercept that map margins to log-odds."""
    is_validation = np.arange(len(feature_ids)) % _VALIDATION_STRIDE == 0
    train_counts = feature_counts.copy()
    for i in np.flatnonzero(is_validation):
        train_counts[labels[i], feature_ids[i]] -= 1

    errors = {}
    for cost in costs:
        weights, bias = _fit_nbsvm(
            list(compress(feature_ids, ~is_validation)),
            labels[~is_validation],
            train_counts,
            cost,
        )
        margins = np.array(
            [
                weights[ids] @ _feature_values(ids) + bias
                for ids in compress(feature_ids, is_validation)
            ]
        )
        slope, intercept = _fit_platt_scaling(margins, labels[is_validation])
        errors[cost, slope, intercept] = np.count_nonzero(
            (slope * margins + intercept > 0) != labels[is_validation]
        )
    min_errors = min(errors.values())
    return min(
        params
        for params, n_errors in errors.items()
        if n_errors <= min_errors + np.sqrt(min_errors + 1)
    )


def _fit_nbsvm(
    feature_ids: list[np.ndarray],
    labels: np.ndarray,
    feature_counts: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit the SVM and return its weights, multiplied by the log-count ratios, and its bias."""
    ratios = log_count_ratios(feature_counts)
    values = [
        (ratios[ids] * _feature_values(ids)).astype(np.float32) for ids in feature_ids
    ]
    weights, bias = dual_coordinate_descent(
        feature_ids, values, 2.0 * labels - 1, N_FEATURES, cost
    )
    return weights * ratios, bias


def _feature_values(feature_ids: np.ndarray) -> np.ndarray:
    return ngram_features.normalized_feature_values(
        feature_ids, np.array([len(feature_ids)])
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Pseudo-observations at margins -1 and 1 stabilise it on small samples."""
    inputs = np.column_stack([np.append(margins, [-1, 1]), np.ones(len(margins) + 2)])
    targets = np.append(labels, [0.05, 0.95])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
