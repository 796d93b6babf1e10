"""Hashed binary n-gram features over two views of a text: lowercased words and word shapes.

A word shape encodes the character classes a word contains, starts with and ends with, its length bucket,
and whether it repeats the previous word or ends a repeated n-gram.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetmill.llm.batches import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
    utf8_bytes,
)
from sheetmill.llm.words import hash_ngrams, hash_strings, split_words

VIEW_BITS = 18
N_FEATURES = 2 << VIEW_BITS

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)

_REPEAT_NGRAM_SIZE = 3
_WORD_LENGTH_BINS = (4, 8, 20)

# One bit per character class. Non-ASCII bytes count as lowercase letters, and unlisted ASCII bytes as symbols.
_CLASS_OF_BYTE = np.where(np.arange(256) < 128, 16, 1)
for _bit, _members in enumerate(
    (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:")
):
    _CLASS_OF_BYTE[list(_members.encode())] = 1 << _bit


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct feature indices, and the feature count per text."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    hashes = hash_strings(pc.utf8_lower(encoded.dictionary))[word_ids]
    shapes = splitmix64(
        _word_shapes(encoded.dictionary)[word_ids] << 2
        | _repetition_flags(hashes, counts)
    )

    keys = []
    for view, (tokens, orders) in enumerate(
        ((hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS))
    ):
        for ngrams, ngram_counts in (hash_ngrams(tokens, counts, n) for n in orders):
            key_offsets = np.arange(len(texts)) * N_FEATURES + (view << VIEW_BITS)
            keys.append(
                np.repeat(key_offsets, ngram_counts)
                + (ngrams >> 64 - VIEW_BITS).view(np.int64)
            )
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[run_starts(sorted_keys)]
    return (unique_keys & N_FEATURES - 1).astype(np.int32), np.bincount(
        unique_keys // N_FEATURES, minlength=len(texts)
    )


def normalized_feature_values(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return feature values that give each view of each text unit L2 norm, regardless of text length."""
    view_ids = 2 * parent_indices(counts) + (features >> VIEW_BITS)
    return (1 / np.sqrt(np.maximum(np.bincount(view_ids), 1)))[view_ids]


def _word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    classes = _CLASS_OF_BYTE[data]
    class_mask = np.bitwise_or.reduceat(classes, offsets[:-1])
    first = classes[offsets[:-1]]
    last = classes[offsets[1:] - 1]
    return (
        class_mask
        | first << 5
        | last << 10
        | np.digitize(np.diff(offsets), _WORD_LENGTH_BINS) << 15
    )


def _repetition_flags(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flag each word: bit 1 if it equals the previous word, bit 0 if it ends an n-gram seen earlier in its text."""
    ngrams, ngram_counts = hash_ngrams(hashes, counts, _REPEAT_NGRAM_SIZE)
    ngram_ids = (
        pa.array(ngrams + parent_indices(ngram_counts).view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary encoding assigns ids in order of first occurrence.
    is_repeated = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
    flags = np.full(len(hashes), 2, np.uint8)
    flags[run_starts(parent_indices(counts), hashes)] = 0
    flags[
        concat_ranges(
            counts_to_offsets(counts)[:-1] + _REPEAT_NGRAM_SIZE - 1, ngram_counts
        )
    ] |= is_repeated
    return flags
