"""Tests that token counts and offsets match the tokenizer and tokens are assigned to sections by the given rule."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetmill.llm.token_counts import count_tokens, concat_fields, line_sections
from sheetmill.llm.tokenizer import WordwiseEncoder, load_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

EDGE_CASE_FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000", "'s", "'"]
EDGE_CASE_FRAGMENTS += ["the", "é", "à", "ệ", "中", "😀", "12", "!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, plain_tokenizer, texts):
    assert isinstance(encoder, WordwiseEncoder)
    expected = [
        plain_tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
    ids, counts = encoder.ids(pa.array(["before", *texts])[1:])
    assert ids.tolist() == [
        n for enc in expected for n in enc.ids
    ] and counts.tolist() == [len(enc) for enc in expected]
    starts, ends, _ = encoder.spans(pa.array(texts[:1]))
    assert list(zip(starts, ends)) == expected[0].offsets


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_assigns_tokens_to_lines_by_end_offset(spark, file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    multiline_text = "\n".join(generate_text(n, n % 9 + 1) for n in range(5000))
    rows = [
        (1, "\n\nfirst line\n\n second 😀 line\nlast"),
        (2, multiline_text),
        *EDGE_CASE_ROWS,
    ]
    actual = count_tokens(
        documents(spark, rows), line_sections(F.col("text")), tokenizer_file=path
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        char_to_line, text = [0], text or ""
        for prev_char, char in zip(text, text[1:]):
            char_to_line.append(char_to_line[-1] + (prev_char == "\n" != char))
        counts = Counter(
            char_to_line[end - 1]
            for _, end in tokenizer.encode(text, add_special_tokens=False).offsets
        )
        expected[
            doc_id,
            counts.total(),
            tuple(counts[line] for line in range(char_to_line[-1] + bool(text))),
        ] += 1
    assert (
        Counter(
            (row.doc_id, row.n_tokens, tuple(s.n_tokens for s in row.sections))
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "wanted"),
    [("first", [2, 0, 0]), ("middle", [1, 1, 0]), ("last", [1, 0, 1])],
)
def test_assigns_boundary_crossing_token_by_rule(spark, rule, wanted):
    text, sections = concat_fields("", a=F.lit("hello w"), b=F.lit("or"), c=F.lit("ld"))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    (row,) = count_tokens(docs, sections, rule=rule).collect()
    assert [(s.name, s.n_tokens, s.n_crossing) for s in row.sections] == list(
        zip("abc", wanted, [1, 1, 1])
    )


def test_invalid_sections_are_clipped_or_empty(spark):
    spans = [
        ("all", -3, 99),
        ("reversed", 8, 2),
        ("open", None, 5),
        ("none", 2, 2),
        None,
        ("head", 0, 5),
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    docs = spark.createDataFrame(
        [(1, "hello world", spans), (2, "hello", None)], schema
    ).coalesce(1)
    first, second = count_tokens(docs, F.col("parts")).collect()
    assert [(s.n_tokens, s.n_crossing) for s in first.sections] == [
        (2, 0),
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
    ]
    assert (second.n_tokens, second.sections) == (1, [])


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), line_sections(F.col("text"))).count() == 0
