"""Tests that pseudonymization is format-preserving, deterministic and reversible with only the key."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sheetmill.llm.feistel import FeistelCipher, digit
from sheetmill.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    keeps_clashing_columns,
    generate_text,
)

# All PII values here are synthetic or published sample numbers.
VALID_PII = [
    ("email", "Jane.Doe+7@mail.example.com"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "ES91 2100 0418 4502 0005 1332"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("ssn", "667-05-1120"),
    ("ipv4", "192.0.2.44"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "(202) 555 0143"),
    ("phone", "+44 20 7946 0958"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "02/29/2024"),
    ("date", "February 29, 2024"),
    ("date", "29 February 2024"),
]
INVALID_PII = "4111111111111112 GB83WEST12345698765432 666-05-1120 256.0.2.44 1.2.3.4.5 2023-02-29 0.4111111111111111 v4.0."
ROWS = [
    *((n, f"😀 see {value}.") for n, (_, value) in enumerate(VALID_PII)),
    (100, INVALID_PII),
    (101, ", ".join(value for _, value in VALID_PII)),
    (102, f"{generate_text(0, 100)} 192.0.2.44 " * 1500),
    (103, "2024-02-29T23:59:01Z ES91 2100 0418 4502 0005 1332 2500 EUR"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def changed(spark):
    return pseudonymize(documents(spark, ROWS), "first key")


@pytest.fixture(scope="module")
def by_id(changed):
    return {row.doc_id: row for row in changed.collect()}


@pytest.fixture(scope="module")
def pseudonym_of(by_id):
    return {
        value: by_id[n].text.removeprefix("😀 see ").removesuffix(".")
        for n, (_, value) in enumerate(VALID_PII)
    }


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def test_replaces_valid_pii_and_preserves_format(by_id, pseudonym_of):
    assert [by_id[n].replaced for n in range(len(VALID_PII))] == [
        [kind] for kind, _ in VALID_PII
    ]
    for value, pseudonym in pseudonym_of.items():
        assert pseudonym != value and (
            shape(pseudonym) == shape(value) or "February" in value
        )


def test_pseudonyms_have_valid_checksums(pseudonym_of):
    for kind, value in VALID_PII:
        compact = re.sub(r"\W", "", pseudonym_of[value])
        if kind == "card":
            assert (
                sum(
                    sum(divmod(int(d) * (1 + n % 2), 10))
                    for n, d in enumerate(reversed(compact))
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )


def test_pseudonyms_are_consistent_across_documents_and_formats(by_id, pseudonym_of):
    assert by_id[101].text == ", ".join(pseudonym_of.values())
    assert by_id[102].text == ROWS[len(VALID_PII) + 2][1].replace(
        "192.0.2.44", pseudonym_of["192.0.2.44"]
    )
    assert (
        pseudonym_of["4111-1111-1111-1111"].replace("-", "")
        == pseudonym_of["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonym_of["+1 (202) 555-0143"]) == "1" + pseudonym_of[
        "202-555-0143"
    ].replace("-", "")
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym_of[date], fmt)
                for (_, date), fmt in zip(VALID_PII[-5:], date_formats)
            }
        )
        == 1
    )


def test_detects_date_followed_by_time_and_iban_followed_by_amount(by_id, pseudonym_of):
    date = pseudonym_of["2024-02-29"]
    iban = pseudonym_of["ES91 2100 0418 4502 0005 1332"]
    assert by_id[103].text == f"{date}T23:59:01Z {iban} 2500 EUR"


def test_invalid_pii_and_edge_case_rows_are_unchanged(changed, by_id):
    assert collect_multiset(
        changed.filter(F.size("replaced") == 0), "doc_id", "text"
    ) == Counter([(100, INVALID_PII), *EDGE_CASE_ROWS])
    assert keeps_clashing_columns(by_id.values())


def test_restore_recovers_original_text_with_key(spark, changed):
    stored_df = documents(spark, changed.collect())
    assert collect_multiset(
        restore(stored_df, "first key"), "doc_id", "text"
    ) == Counter(ROWS)


def test_feistel_cipher_is_key_dependent_permutation(spark):
    digits = F.array(
        digit(F.col("id") % 7, 7),
        digit(F.floor(F.col("id") / 7) % 10, 10),
        digit(F.col("id") / 70, 3),
    )
    permuted = (
        spark.range(210)
        .select(*(FeistelCipher(key).permute("test", digits) for key in ("a", "b")))
        .collect()
    )
    domain = {(x, y, z) for x in range(7) for y in range(10) for z in range(3)}
    assert (
        {tuple(first) for first, _ in permuted}
        == {tuple(second) for _, second in permuted}
        == domain
    )
    assert sum(first == second for first, second in permuted) < 10


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), "key").collect() == []
