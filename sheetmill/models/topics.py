"""Classify sheets by topic using the words in their names, titles, labels and headings."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.text import word_keys

SHEET_KEY = ["workbook_id", "sheet_idx"]

# Number of hash buckets for words. Bounds the size of the model and of each sheet's word set.
WORD_BUCKETS = 1 << 14
# The sheet name, column 0 (titles) and column 1 (labels) each have their own role; later columns share one.
_HEADING_ROLE = 3


def extract_sheet_words(rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its set of hashed ``words``. Duplicate rows do not affect the result."""
    texts = rows.select(
        *SHEET_KEY,
        F.posexplode(F.concat(F.array("sheet_name"), "cells.text")).alias(
            "place", "text"
        )
    )
    return (
        texts.filter(F.isnotnull("text"))
        .select(
            *SHEET_KEY, F.least("place", F.lit(_HEADING_ROLE)).alias("role"), "text"
        )
        .distinct()
        .select(*SHEET_KEY, "role", F.explode_outer(word_keys("text")).alias("word"))
        .groupBy(*SHEET_KEY)
        .agg(F.collect_set(F.pmod(F.hash("role", "word"), WORD_BUCKETS)).alias("words"))
    )


def fit_topics(labelled: DataFrame) -> PipelineModel:
    """Fit naive Bayes to sheets with ``words`` and ``topic``. It trains in one pass and tolerates label noise.

    Word vectors are normalized to unit length to avoid overconfident predictions on long sheets.
    """
    indexer = StringIndexer(
        inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled)
    if not indexer.labels:
        raise ValueError("there is no labelled sheet to learn from")
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=WORD_BUCKETS, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        NaiveBayes(smoothing=1e-3),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(labelled))


def predict_topics(model: PipelineModel, sheets: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` and its probability (``confidence``) to sheets with ``words``."""
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(sheets).select(
        *sheets.columns, "predicted_topic", confidence
    )


def accuracy(predictions: DataFrame, group_col: str) -> DataFrame:
    """Return the number of labelled ``sheets`` and the prediction accuracy, grouped by ``group_col``."""
    is_correct = (F.col("predicted_topic") == F.col("topic")).cast("double")
    labelled = predictions.filter(F.isnotnull("topic"))
    return labelled.groupBy(group_col).agg(
        F.count("*").alias("sheets"), F.avg(is_correct).alias("accuracy")
    )
