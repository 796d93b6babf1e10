"""Test the corpus jobs and pipeline end to end on the sample tables."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetmill.llm import equivalent_sql, jobs
from sheetmill.scratch import stage
from tests.llm import corpus
from tests.support.oracle import assert_matches_relation
from tests.support.spark import get_executed_plan


@pytest.fixture(scope="module")
def db(sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection


def run_stages(spark, docs, sample_dir):
    dfs = [docs]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], sample_dir)))
    assert all(df.dtypes == docs.dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


@pytest.mark.parametrize(
    "job", ["nearest_vectors", "passage_removals", "near_duplicate_classes"]
)
def test_job_matches_reference_sql(spark, sample_dir, db, job):
    assert_matches_relation(
        getattr(jobs, job)(spark, sample_dir),
        db.sql(getattr(equivalent_sql, job.upper())),
    )


@pytest.mark.parametrize(
    "job", [jobs.pseudonymized_documents, jobs.secret_findings, jobs.mixed_documents]
)
def test_job_plan_has_no_python_udfs_or_cartesian_products(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct",
        get_executed_plan(job(spark, sample_dir)),
    )


def test_quality_classifier_predicts_held_out_labels(spark, sample_dir, db):
    labels = dict(db.sql("SELECT doc_id, quality FROM labels").fetchall())
    scored = [
        row
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert len(scored) > 50 and sum(
        row.predicted == labels[row.doc_id] for row in scored
    ) >= 0.97 * len(scored)


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, db, plain_tokenizer
):
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = sample.unionByName(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS), allowMissingColumns=True
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("score", "secrets", "copy", "shuffle_key")}
    )
    raw, filtered, deduplicated, redacted, mixed, chunks = run_stages(
        spark, docs, sample_dir
    )

    filtered_texts = {row.text for row in filtered}
    labelled = db.sql(
        "SELECT quality, text FROM labels NATURAL JOIN documents"
    ).fetchall()
    outcomes = Counter((label, text in filtered_texts) for label, text in labelled)
    assert outcomes[1, False] + outcomes[0, True] <= 0.02 * outcomes.total() and len(
        filtered
    ) < len(raw)

    assert 0.8 * len(filtered) < len(deduplicated) < len(filtered)
    assert not corpus.find_jaccard_edges(
        [set(map(hash, corpus.build_shingles(row.text))) for row in deduplicated[:400]]
    )

    def count_rows_with_secrets(rows):
        return sum(bool(re.search("[0-9a-f]{24}", row.text or "")) for row in rows)

    assert count_rows_with_secrets(redacted) == 0 < count_rows_with_secrets(
        deduplicated
    ) and len(redacted) == len(deduplicated)
    assert all(
        row.n_chars == len(row.text) for row in set(redacted) - set(deduplicated)
    )

    chars_before, chars_after = (
        sum(len(row.text or "") for row in rows) for rows in (redacted, mixed)
    )
    assert (
        set(mixed) < set(redacted)
        and len(set(mixed)) < len(mixed)
        and chars_after == pytest.approx(chars_before, rel=0.15)
    )

    encodings = plain_tokenizer.encode_batch(
        [row.text or "" for row in mixed], add_special_tokens=False
    )
    token_counts = Counter(
        np.frombuffer(b"".join(chunk.token_ids for chunk in chunks), "<u4").tolist()
    )
    assert token_counts == Counter(
        token
        for encoding in encodings
        for token in (*encoding.ids, jobs.END_OF_DOCUMENT)
    )
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= 1.02 * token_counts.total() / 1024
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
