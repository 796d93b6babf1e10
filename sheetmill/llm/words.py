"""Split batches of text into words and compute 64-bit word and n-gram hashes.

Words are delimited by ASCII whitespace (U+0009 to U+000D and U+0020).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sheetmill.llm.batches import counts_to_offsets, concat_ranges

_NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words in input order, and the word count per text. Null text has zero words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), np.diff(
        counts_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the hash of each word, computed once per distinct word."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word n-gram, and the n-gram count per text. N-grams never cross text boundaries."""
    ngram_hashes = word_hashes[: max(len(word_hashes) - n + 1, 0)].copy()
    for shift in range(1, n):
        ngram_hashes *= _NGRAM_MULTIPLIER
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return (
        ngram_hashes[concat_ranges(counts_to_offsets(word_counts)[:-1], ngram_counts)],
        ngram_counts,
    )
