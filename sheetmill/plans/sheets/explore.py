"""Explore sheet contents to help locate tables and define their layouts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.text import KeywordRule
from sheetmill.layouts import catalog
from sheetmill.models import layout_proposals, topics
from sheetmill.operators import extraction, profiling
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_input, read_sheets

log = logging.getLogger(__name__)

SEARCH_RULES = {
    "total": catalog.TOTAL_MARKER,
    "commodities": catalog.COMMODITIES_MARKER,
    "investment": catalog.SHEETS_BY_TITLE["investment"].keywords,
    "foreign_trade": KeywordRule(
        any_of=("nhapkhau", "xuatkhau"), none_of=catalog.TRADE_EXCLUDED_KEYWORDS
    ),
}
MEASURE_COLS = (2, 3, 5, 6)


def text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary of all cell texts and the normalized, letters-only keys used to match them."""
    return profiling.build_text_dictionary(read_sheets(spark, data_dir))


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[str, KeywordRule] = SEARCH_RULES,
) -> DataFrame:
    """Match every text cell against keyword rules to locate tables and markers."""
    return profiling.search(read_sheets(spark, data_dir), rules)


def cell_measures(
    spark: SparkSession, data_dir: str, *, cols: Sequence[int] = MEASURE_COLS
) -> DataFrame:
    """Parse the mixed-type cells of the measure columns into exact decimals."""
    return profiling.measures(read_sheets(spark, data_dir), cols)


def sheet_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each workbook's GDP, import, export and investment sheets by name, with match counts."""
    selected_sheets = extraction.select_sheets(
        read_sheets(spark, data_dir), catalog.SHEETS_BY_NAME
    )
    return selected_sheets.select(
        "workbook_id", "rule", "sheet_idx", "sheet_name", "matches"
    )


def sheet_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each workbook's GDP and investment sheets by title text, with match counts."""
    selected_sheets = extraction.select_sheets(
        read_sheets(spark, data_dir), catalog.SHEETS_BY_TITLE
    )
    return selected_sheets.select(
        "workbook_id", "rule", "sheet_idx", "sheet_name", "title_row", "matches"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the contents of each column by sheet type and year."""
    return profiling.profile_columns(read_sheets(spark, data_dir))


def approx_label_counts(
    spark: SparkSession, data_dir: str, *, label_col: int = 1
) -> DataFrame:
    """Compute approximate distinct counts of row labels and series, per year and cumulatively."""
    return profiling.estimate_distinct_labels(read_sheets(spark, data_dir), label_col)


def frequent_labels(
    spark: SparkSession, data_dir: str, *, label_col: int = 1, one_in: int = 200
) -> DataFrame:
    """Find the most frequent row labels across all sheets, to seed a standard vocabulary."""
    return profiling.find_frequent_labels(
        read_sheets(spark, data_dir), label_col, one_in
    )


def layout_discovery(
    spark: SparkSession, data_dir: str, *, min_sheets: int = 1
) -> DataFrame:
    """Group sheets by structure and propose a row in the layouts table for each group."""
    return layout_proposals.propose_layouts(read_sheets(spark, data_dir), min_sheets)


def sheet_topic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hold_out_one_in: int = 5,
) -> DataFrame:
    """Train a topic classifier on the labelled sheets and predict the topic of every sheet.

    The train/test split is by workbook ID to avoid leakage, since sheets in the same workbook are similar.
    The accuracy of each split is logged and written to the ``topic_accuracy`` table.
    """
    is_holdout = F.col("workbook_id") % hold_out_one_in == 0
    split = (
        F.when(F.isnull("topic"), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    words = topics.extract_sheet_words(read_sheets(spark, data_dir))
    labels = read_input(spark, data_dir, "sheet_topics")
    sheets = stage(
        words.join(labels, topics.SHEET_KEY, "left").withColumn("split", split)
    )
    model = topics.fit_topics(sheets.filter(F.col("split") == "train"))
    predictions = stage(topics.predict_topics(model, sheets).drop("words"))
    scores = publish(
        topics.accuracy(predictions, "split"),
        f"{resolve_output_dir(spark, out_dir, 'topics')}/topic_accuracy",
    )
    for score in scores.collect():
        log.info(
            "accuracy on %d %s sheets: %.3f", score.sheets, score.split, score.accuracy
        )
    return predictions.select(
        *topics.SHEET_KEY,
        "split",
        F.col("predicted_topic").alias("topic"),
        "confidence",
    )
