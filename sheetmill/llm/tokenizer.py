"""Tokenize batches of text using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from sheetmill.llm.batches import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    iter_slices,
    utf8_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger slices contain more duplicate words, which only need to be encoded once.
BYTES_PER_SLICE = 4 << 20

# About 60 MB of cached words and their token IDs.
MAX_CACHED_WORDS = 1 << 21

# The tokenizers library holds on the order of a hundred bytes per returned token.
_BYTES_PER_CALL = 1 << 16

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary remaps to code points starting at U+0100.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_REMAPPED_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)

# A space or newline followed by printable Latin characters, which all Unicode versions classify identically.
# Long words are excluded because rank-based merging takes quadratic time.
_PLAIN_WORD_PATTERN = "^[ \n][!-~¡-ɏ]{1,64}$"


class Encoder:
    """Encodes texts as token IDs without adding special tokens. Each task uses its own copy."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs in input order, and the token count per text."""
        id_lists = [
            encoding.ids for encoding in self._encodings(texts, with_offsets=False)
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends as code point offsets into the concatenated texts, and the count per text."""
        text_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        token_spans = [
            np.array(encoding.offsets, np.int64).reshape(-1, 2) + text_offset
            for encoding, text_offset in zip(
                self._encodings(texts, with_offsets=True), text_offsets
            )
        ]
        return *np.concatenate(token_spans).T, np.fromiter(
            map(len, token_spans), np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encodings(self, texts: pa.Array, *, with_offsets: bool) -> Iterator[Encoding]:
        encode = (
            self._tokenizer.encode_batch
            if with_offsets
            else self._tokenizer.encode_batch_fast
        )
        for batch_slice in iter_slices(texts, _BYTES_PER_CALL):
            yield from encode(
                texts[batch_slice].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )


class WordwiseEncoder(Encoder):
    """A byte-level BPE encoder that encodes each distinct word once, giving identical results several times faster.

    Splitting into words is safe because byte-level BPE never merges non-whitespace with the whitespace after it.
    Plain words are encoded by ``tiktoken`` with the same vocabulary, which is faster as it does not track offsets.
    """

    def __init__(self, definition: Broadcast):
        super().__init__(definition)
        self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids, counts = flatten_list_array(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts = self.ids(texts)
        byte_offsets = counts_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(
            utf8_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            counts,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        byte_decoder = dict(enumerate(_REMAPPED_BYTES, 0x100))
        vocabulary = self._tokenizer.get_vocab(False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        return tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        # Use the large word cache as the probe side to keep the hash table small.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._are_plain(words.take(cache_misses))
        for indices, encode in (
            (cache_misses[is_plain], self._plain_ids),
            (cache_misses[~is_plain], super().ids),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, to_list_array(*encode(words.take(indices)))]
            )
        return self._word_ids.take(cache_indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token.content))
        return is_plain.to_numpy(zero_copy_only=False)

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, word_offsets = utf8_bytes(words)
        ids = np.array(self._merger.encode_ordinary(data.tobytes().decode()), np.uint32)
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """Load and broadcast a tokenizer file, so executors do not need a local copy.

    Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    definition = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    encoder_cls = (
        WordwiseEncoder if _is_plain_byte_bpe(json.loads(definition)) else Encoder
    )
    return encoder_cls(spark.sparkContext.broadcast(definition))


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", ())
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or definition["post_processor"]
        )
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and merged_ids == sorted(set(merged_ids))
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or newline guaranteed to follow non-whitespace."""
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data[np.maximum(space_offsets - lag, 0)] for lag in (1, 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _MULTIBYTE_SPACE_BYTES)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)
