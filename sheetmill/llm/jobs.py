"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm import (
    edit_join,
    jaccard_join,
    mixing,
    packing,
    pivot_search,
    pseudonyms,
    token_counts,
)
from sheetmill.llm.columns import text_or_empty
from sheetmill.llm.quality import QualityModel, train_quality_model
from sheetmill.llm.repeated_passages import remove_repeated_passages
from sheetmill.llm.secret_ledger import BASE_RULES, ScanLedger
from sheetmill.operators.relational import ensure_parallelism, alias_columns
from sheetmill.scratch import resolve_output_dir
from sheetmill.sources.inputs import get_input_path

log = logging.getLogger(__name__)

END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3
NEIGHBOURS, QUERY_EVERY = 5, 50

# Spark redacts config values whose key contains "secret".
KEY_SETTING = "spark.sheetmill.pseudonyms.secret"
TRIAL_KEY = "for trials only"


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on labeled documents, excluding a 20% holdout set."""
    labels = _read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(
        docs,
        labels.filter(~_is_held_out()).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in the documents using the key in ``spark.sheetmill.pseudonyms.secret``."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    pseudonymized = pseudonyms.pseudonymize(
        _read_table(spark, data_dir, "documents"), key or TRIAL_KEY
    )
    return pseudonymized.withColumns(
        {"n_chars": F.length("text").cast("long"), "n_replaced": F.size("replaced")}
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences, returning each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir), end_id=END_OF_DOCUMENT
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a shuffled mixture ``epochs`` times the corpus size, weighting sources by size ** (1 / temperature)."""
    return mixing.mix_sources(
        _read_table(spark, data_dir, "documents"),
        temperature=temperature,
        epochs=epochs,
        seed=seed,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return pivot_search.build_index(vectors).search(queries, NEIGHBOURS)


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Return the secrets detected in each document as ``spans``, with counts and a digest of base rule matches.

    Pass the ``ledger_dir`` of an earlier run to scan incrementally, covering only new texts and changed rules.
    """
    ledger = ScanLedger(spark, resolve_output_dir(spark, ledger_dir, "secret-ledger"))
    scanned = ledger.scan(_read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    counts = {
        f"n_{kind}": F.size(filter_by_kind(kind)).cast("long") for kind in base_kinds
    }
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256)
    return scanned.select(
        "doc_id",
        *alias_columns(**counts, base_sha256=digest, spans=format_spans("secrets")),
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, with a per-line breakdown."""
    return token_counts.count_tokens(
        _read_documents(spark, data_dir), token_counts.line_sections(text_or_empty())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = build_quality_model(docs, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose edit distance is at most 5% of their length in characters."""
    return edit_join.cluster_by_edit_distance(_read_documents(spark, data_dir))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return jaccard_join.cluster_by_jaccard(_read_documents(spark, data_dir)).drop(
        "address"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has too few input splits."""
    return ensure_parallelism(_read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
