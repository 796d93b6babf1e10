"""Incremental secret scanning backed by a ledger of scanned blobs, using only native Spark expressions.

File versions are keyed by content hash, and rules by the hash of their definition. The ledger records
which rule versions have been applied to each blob, along with their findings. Each run scans only new
(blob, rule) pairs, deduplicated across paths, and joins all findings back to the input.
The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.columns import (
    nest_row,
    content_hash,
    let,
    match_spans,
    named_struct,
    text_or_empty,
    unnest_row,
)
from sheetmill.location import Location
from sheetmill.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    alias_columns,
)
from sheetmill.scratch import stage, staging

_FINDINGS_SCHEMA = "array<struct<rule_version: string, start: int, end: int>>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"
)
_BYTES_PER_FINDING = 64


@dataclass(frozen=True)
class SecretRule:
    """A Java regex for one kind of secret. Matches need at least ``min_length`` characters in capture ``group``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule definition, so the version never needs a manual bump."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented credential formats.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
)


class ScanLedger:
    """An append-only Parquet table of scanned blobs in a shared directory.

    Entries are self-contained and duplicates are ignored, so an interrupted run leaves the ledger consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = STANDARD_RULES,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rule_versions`` applied and their ``findings``."""
        if not Location(self.spark, self.folder).exists():
            return self.spark.range(0).select(
                F.inline(F.lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Scan the ``text`` column incrementally, update the ledger and add a ``secrets`` column.

        Each secret is a struct of ``kind``, ``start`` and ``end`` (0-based code points, end exclusive) spanning the
        full match. Secrets are sorted by start, then by rule order; matches from different rules may overlap.

        All input rows and columns (such as path and revision) are preserved, including duplicates and nulls;
        only an existing ``secrets`` column is overwritten. Null or empty text yields an empty array.
        """
        self._scan_unseen(
            file_versions.select(
                *alias_columns(blob=content_hash(text_or_empty()), text=text_or_empty())
            )
        )
        secrets = broadcast_if_small(
            stage(self._secrets_by_blob()), _BYTES_PER_FINDING * F.size("secrets")
        )
        joined = nest_row(file_versions, blob=content_hash(text_or_empty())).join(
            secrets, "blob", "left"
        )
        return unnest_row(joined, secrets=F.coalesce("secrets", F.array()))

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _scan_unseen(self, blobs: DataFrame) -> None:
        scan_history = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("rule_versions")
        with staging() as stage_temp:
            blob_rules = (
                blobs.select("blob")
                .distinct()
                .join(scan_history, "blob", "left")
                .select("blob", pending_rules)
            )
            pending = stage_temp(blob_rules.filter(F.size("rule_versions") > 0))
            if pending.isEmpty():
                return
            if fits_broadcast(pending.select("blob")):
                blobs = blobs.join(
                    F.broadcast(pending.select("blob")), "blob", "left_semi"
                )
            findings = F.flatten(
                F.array_compact(F.array(*map(_scan_with_rule, self.rules)))
            ).alias("findings")
            blobs_to_scan = blobs.dropDuplicates(["blob"]).join(
                pending.hint("shuffle_hash"), "blob"
            )
            blobs_to_scan.select("blob", "rule_versions", findings).write.mode(
                "append"
            ).parquet(self.folder)

    def _secrets_by_blob(self) -> DataFrame:
        """Aggregate the current rules' findings by blob, omitting blobs with no findings."""
        kinds = F.lit([rule.kind for rule in self.rules])
        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        secrets = F.transform(
            sorted_findings,
            lambda s: named_struct(kind=F.get(kinds, s.rule), start=s.start, end=s.end),
        )
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule",
                F.array_position(self._versions(), F.col("rule_version")).cast("int")
                - 1,
            )
            .filter(F.col("rule") >= 0)
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )


def redact(text: Column, secrets: Column, replacement: str = "[SECRET]") -> Column:
    """Replace each secret with ``replacement``, merging overlapping or adjacent spans. Null text stays null."""

    def extract_unredacted_segments(ends: Column, starts: Column) -> Column:
        # With starts and ends sorted independently, no secret covers the text between end n and start n + 1.
        gaps = F.zip_with(
            ends,
            starts,
            lambda end, start: named_struct(first=end + 1, length=start - end),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == F.size(secrets))
        )
        return let(
            text,
            lambda full_text: F.transform(
                valid_gaps, lambda gap: F.substr(full_text, gap.first, gap.length)
            ),
        )

    ends = F.array_prepend(F.sort_array(secrets["end"]), 0)
    starts = F.array_append(F.sort_array(secrets["start"]), F.length(text))
    return F.when(
        F.size(secrets) > 0,
        F.array_join(extract_unredacted_segments(ends, starts), replacement),
    ).otherwise(text)


def _scan_with_rule(rule: SecretRule) -> Column:
    """Return the rule's findings for a pending blob, or null if the rule was already applied or does not match."""
    text = F.col("text")

    def to_finding(span: Column, captured: Column) -> Column:
        finding = named_struct(
            rule_version=F.lit(rule.version), start=span.start, end=span.end
        )
        return F.when(F.length(captured) >= rule.min_length, finding)

    groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    findings = F.array_compact(
        F.zip_with(match_spans(text, rule.pattern), groups, to_finding)
    )
    return F.when(
        F.array_contains("rule_versions", rule.version) & text.rlike(rule.pattern),
        findings,
    )
