"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
written as Parquet to the shared checkpoint directory and read back by the next stage, so an executor
failure recomputes at most one stage. Every stage except the last preserves its input columns, regardless
of their names or types. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm import jaccard_join, jobs, mixing, packing
from sheetmill.llm.columns import nest_row, unnest_row
from sheetmill.llm.secret_ledger import ScanLedger, redact
from sheetmill.operators.relational import ensure_parallelism
from sheetmill.scratch import resolve_output_dir, make_iterative_stager
from sheetmill.sources.inputs import get_input_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no labels,
    all documents are kept.
    """
    nested_df = ensure_parallelism(_apply_to_columns(docs, "doc_id", "text"))
    return unnest_row(
        jobs.build_quality_model(nested_df, sf_dir)
        .score(nested_df)
        .filter(F.col("score") >= jobs.MIN_QUALITY)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one. Documents with no words are never grouped and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted rows.

    No rows are dropped, and rows with null or empty text pass through unchanged.
    """
    scanned_df = ScanLedger(
        spark, resolve_output_dir(spark, None, "secret-ledger")
    ).scan(_apply_to_columns(docs, "text"))
    redacted_df = scanned_df.withColumn(
        "text", redact(F.col("row.text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unnest_row(redacted_df, text=F.col("text"), n_chars=n_chars)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size.

    Size is measured in characters, and null counts as a separate source. Upsampled rows keep their original id.
    """
    return unnest_row(
        mixing.mix_sources(_apply_to_columns(docs, "doc_id", "text", "source"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 1024-token sequence.

    Every copy of a document is packed. Null or empty text produces only the end-of-document token.
    """
    return packing.pack_sequences(
        packing.chunk_documents(ensure_parallelism(docs), end_id=jobs.END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = spark.read.parquet(get_input_path(sf_dir, "documents"))
    checkpoint = make_iterative_stager()
    for _, stage_fn in STAGES:
        docs = checkpoint(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_to_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Nest each row and expose only the given columns, so an operator's output cannot overwrite the others."""
    return nest_row(docs, **{name: F.col(name) for name in column_names})
