"""Tests that the scan ledger matches a Python regex reference and scans incrementally."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sheetmill.llm.secret_ledger import BASE_RULES, ScanLedger, SecretRule, redact
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    keeps_clashing_columns,
    generate_text,
)

# All credentials here are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = [
    "token",
    "Password",
    "api_key",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "abc",
    "AKIA",
    ACCESS,
    HEX,
    HEX[:12],
]

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_find_secrets(text):
    secrets = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(secrets, key=lambda secret: secret[1]))


def test_spans_equal_leftmost_regex_matches(spark, tmp_path, nothing_fits_a_broadcast):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 25))) for n in range(600)]
    rows += [
        (700, "token: token: abcdefgh"),
        (701, f"{generate_text(0, 30)} secret={HEX} " * 5000),
        *EDGE_CASE_ROWS,
    ]
    scanned = (
        ScanLedger(spark, str(tmp_path / "ledger"), BASE_RULES)
        .scan(documents(spark, rows))
        .collect()
    )
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.secrets))) for row in scanned
    )
    assert actual == Counter(
        (doc_id, text, reference_find_secrets(text)) for doc_id, text in rows
    )
    assert keeps_clashing_columns(scanned)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rows, rules):
        ledger = ScanLedger(spark, str(tmp_path / "ledger"), rules)
        kinds = collect_multiset(
            ledger.scan(documents(spark, rows)),
            "doc_id",
            F.array_join("secrets.kind", ","),
        )
        return (
            dict(kinds.keys()),
            ledger.entries().select(F.explode("rule_versions")).count(),
        )

    initial_rows = [(1, ACCESS), (2, ACCESS), (3, "pin 1234")]
    assert scan([], BASE_RULES) == ({}, 0)
    assert scan(initial_rows, BASE_RULES) == ({1: "access", 2: "access", 3: ""}, 6)
    assert scan([*initial_rows, (4, ACCESS), (5, HEX)], BASE_RULES)[1] == 9
    assert scan(initial_rows, [*BASE_RULES, SecretRule("pin", r"\d{4}")]) == (
        {1: "access", 2: "access", 3: "pin"},
        11,
    )
    assert scan(initial_rows, [SecretRule("pin", r"\d{5}")]) == (
        {1: "", 2: "", 3: ""},
        13,
    )
    assert scan(initial_rows, BASE_RULES) == ({1: "access", 2: "access", 3: ""}, 13)


def test_redact_merges_overlapping_secrets_into_one_placeholder(spark, tmp_path):
    cases = {
        f'é token = "{HEX}" and {ACCESS}': 'é [SECRET]" and [SECRET]',
        f"{ACCESS}{HEX} 😀": "[SECRET] 😀",
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----!": "[SECRET]!",
        "ftp://user:madeup@example.com": "ftp://[SECRET]@example.com",
        f"ghp_{'X' * 36}, xoxb-{'X' * 12}, eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9}": "[SECRET], [SECRET], [SECRET]",
        "the token is clean": "the token is clean",
        None: None,
    }
    scanned_df = ScanLedger(spark, str(tmp_path / "ledger")).scan(
        documents(spark, list(enumerate(cases)))
    )
    assert (
        dict(
            scanned_df.select("text", redact(F.col("text"), F.col("secrets"))).collect()
        )
        == cases
    )
