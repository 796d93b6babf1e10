"""Tests that passage deduplication with super-k-mer partitioning matches a brute-force index of all windows."""

from collections import Counter

import pytest

from sheetmill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    apply_word_edits,
    split_words,
)


def reference_deduplicate_passages(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            remaining_words
        )


def results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in df.collect()
    )


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    passages = [generate_text(length, length) for length in (49, 50, 51, 130)]
    texts = [
        f"{generate_text(1000 + n, n % 70)}\n{passages[n % 4]}\t {generate_text(2000 + n, n * 7 % 60)}"
        for n in range(80)
    ]
    texts += [generate_text(1, 300)] * 5 + [
        apply_word_edits(generate_text(1, 300), seed, 3) for seed in range(10)
    ]
    texts += [
        "ha " * 400,
        "ha " * 50,
        "ha ho " * 90,
        "ho ha " * 40,
        generate_text(2, 70) + " " + generate_text(2, 70),
    ]
    texts += [
        generate_text(3, 40_000),
        generate_text(4, 100) + " " + generate_text(3, 39_000),
        generate_text(1, 300).upper(),
    ]
    rows = [
        *((n * 37 % 499, text) for n, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 300)),
    ]
    rows += [
        (700, generate_text(5, 60)),
        (700, generate_text(5, 70)),
        (701, generate_text(5, 80)),
        (701, generate_text(5, 80)),
        (701, generate_text(6, 80)),
    ]
    assert results(remove_repeated_passages(documents(spark, rows))) == Counter(
        reference_deduplicate_passages(rows, 50)
    )


@pytest.mark.parametrize(("window", "bucket_size"), [(9, 4096), (7, 2)])
def test_skewed_buckets_match_reference_with_or_without_splitting(
    spark, window, bucket_size, nothing_fits_a_broadcast
):
    rows = [(n, generate_text(n, n % 60, vocabulary=3)) for n in range(120)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, bucket_size=bucket_size
    )
    assert results(deduped_df) == Counter(reference_deduplicate_passages(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y z \n")]), 3
    )
    assert collect_multiset(deduped_df, "text", deduped_df.removed.cast("string")) == {
        ("a b c", "[]"): 1,
        (" x\n\ny z \n", "[{1, 4}]"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
