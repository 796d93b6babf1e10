"""Cluster label keys that differ by single-character edits, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.graph import connected_components
from sheetmill.operators.relational import join_skewed, alias_columns
from sheetmill.scratch import stage

# Matches the length of a SHA-256 hex digest, so a digest never collides with a shorter, unhashed string.
_CHUNK_LENGTH = 64


def cluster_keys(
    counts: DataFrame, key_col: str, count_col: str, min_length: int
) -> DataFrame:
    """Annotate each distinct key with its cluster's most frequent key (``standard_key``) and ``cluster_size``.

    Keys of at least ``min_length`` characters are linked if they differ by one insertion, deletion or
    substitution. Clusters are the connected components of the resulting graph.
    """
    neg_count = (-F.col(count_col)).alias("rarity")
    # Rank frequent keys first so that most misspellings point to their cluster's root from the start.
    keys = stage(
        counts.withColumn(
            "node", F.struct(neg_count, _hash_if_long(F.col(key_col)).alias("id"))
        )
    )
    roots = connected_components(
        _build_single_edit_edges(
            keys.filter(F.length(key_col) >= min_length), F.col(key_col)
        )
    )
    members = keys.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        *alias_columns(
            standard_key=F.min_by(key_col, F.struct(neg_count, key_col)),
            cluster_size=F.count("*"),
        )
    )
    return join_skewed(members, clusters, ["root"]).select(
        *counts.columns, "standard_key", "cluster_size"
    )


def _build_single_edit_edges(keys: DataFrame, key_col: Column) -> DataFrame:
    """Build edges with the same connected components as the graph of all key pairs at edit distance 1.

    Each key is expanded into patterns with a wildcard substituted or inserted at each position. Two keys
    are one edit apart if and only if they share a pattern. Keys sharing a pattern form a clique, so
    one edge from each to the minimum node is enough to preserve connectivity.
    """
    patterns = _generate_wildcard_patterns(keys, key_col).withColumnRenamed(
        "node", "src"
    )
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(*alias_columns(dst=F.min("src"), keys=F.count("*")))
        .filter(F.col("keys") > 1)
    )
    return patterns.join(shared_patterns, "pattern").select("src", "dst")


def _generate_wildcard_patterns(keys: DataFrame, key_col: Column) -> DataFrame:
    """Return one row per ``node`` and wildcard ``pattern`` of its key.

    The chunk containing the wildcard is kept as plain text. Long prefixes and suffixes are hashed once
    per chunk, so patterns stay short even for very long keys.
    """
    replace_len = F.col("replaced")
    start = F.col("start")
    chunk = F.col("stretch")
    chunk_len = _CHUNK_LENGTH - 1 + replace_len
    parts = alias_columns(
        head=_hash_if_long(F.left(key_col, start)),
        stretch=F.substr(key_col, start + 1, chunk_len),
        tail=_hash_if_long(F.substr(key_col, start + 1 + chunk_len)),
    )
    return (
        keys.withColumn("replaced", F.explode(F.lit([0, 1])))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.length(key_col) - replace_len, F.lit(_CHUNK_LENGTH)
                )
            ),
        )
        .select("node", replace_len, *parts)
        .withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.length(chunk) + 1 - replace_len))
        )
        .select(
            "node",
            F.concat(
                "head", F.overlay(chunk, F.lit("*"), "at", replace_len), "tail"
            ).alias("pattern"),
        )
    )


def _hash_if_long(text: Column) -> Column:
    """Replace text with its SHA-256 digest if it is at least as long as the digest."""
    return F.when(F.length(text) >= _CHUNK_LENGTH, F.sha2(text, 256)).otherwise(text)
