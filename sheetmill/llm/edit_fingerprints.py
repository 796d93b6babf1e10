"""Fingerprints that map edit distance to Hamming distance, with banding and verification.

Uses the embedding of Chakraborty, Goldenberg and Koucký (2016). A random walk emits the character at its
current position, and a random bit for that step and character decides whether it advances. All texts use the
same bits, so walks over two texts resynchronise soon after an edit. As in Zhang and Zhang's EmbedJoin
(2017), sampled steps of several walks form LSH bands, and texts that share a band are verified exactly.

Each sample is drawn from the steps by reservoir sampling with size one. It is therefore uniform over a text of
any length, and two texts sample the same step as often as their lengths allow. Texts are never split into
chunks, because after an insertion the walks would have to resynchronise at every chunk boundary.

This module compares given texts; :mod:`sheetmill.llm.edit_join` finds near-duplicates across a whole corpus.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.llm.batches import (
    to_list_array,
    counts_to_offsets,
    returning_memory,
    splitmix64,
    iter_slices,
)

# The current characters of a text's eight walks pack into one 64-bit word, as do the eight samples of a band.
WALKS, BANDS_PER_WALK, SAMPLES_PER_BAND = 8, 6, 8
BANDS = WALKS * BANDS_PER_WALK
MAX_EDIT_SHARE = 0.05

_SAMPLES_PER_WALK = BANDS_PER_WALK * SAMPLES_PER_BAND
_STEPS_PER_CHUNK = 128

# Each step is vectorised across all texts in a slice, so large slices amortise the per-step overhead.
_BYTES_PER_SLICE = 40 << 20


def fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a text's fingerprint: an array of ``BANDS`` longs with one byte per sample. Null is treated as empty."""
    return fingerprints(F.array(text), seed)[0]


def fingerprints(texts: Column, seed: int = 0) -> Column:
    """Compute the :func:`fingerprint` of each text in an array. Duplicate texts within a batch are processed once."""

    @F.arrow_udf("array<array<long>>")
    def embed(text_lists: pa.Array) -> pa.Array:
        with returning_memory():
            bands = _compute_bands_deduplicated(
                text_lists.flatten().fill_null(""), seed
            )
        counts = pc.list_value_length(text_lists).fill_null(0).to_numpy()
        return to_list_array(
            to_list_array(bands.ravel(), np.full(len(bands), BANDS)), counts
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it when filtering on its result.
    return embed.asNondeterministic()(texts)


def as_hex(bands: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(bands, lambda band: F.lpad(F.hex(band), 16, "0")), "")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints: 1 minus the estimated relative Hamming distance."""

    def add_nonzero_byte_count(acc: Column, bits: Column) -> Column:
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return acc + F.bit_count(bits.bitwiseAND(0x0101010101010101))

    differences = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    return 1 - F.aggregate(differences, F.lit(0), add_nonzero_byte_count) / (
        BANDS * SAMPLES_PER_BAND
    )


def count_shared_bands(left: Column, right: Column) -> Column:
    """Count the matching bands of two fingerprints. A single match makes their texts a candidate pair."""
    return F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))


def bounded_edit_distance(
    left: Column, right: Column, max_share: float = MAX_EDIT_SHARE
) -> Column:
    """Return the edit distance of two texts, or null if it exceeds ``max_share`` times the longer length."""
    max_edits = F.floor(F.greatest(F.length(left), F.length(right)) * max_share)
    # The cost grows with the threshold, so try smaller thresholds first.
    attempts = (
        F.call_function(
            "levenshtein", left, right, F.ceil(max_edits / divisor).cast("int")
        )
        for divisor in (16, 4, 1)
    )
    return F.when(left == right, 0).otherwise(
        F.coalesce(*(F.get(F.array_remove(F.array(n), -1), 0) for n in attempts))
    )


def _compute_bands_deduplicated(texts: pa.Array, seed: int) -> np.ndarray:
    encoded = texts.dictionary_encode()
    chunks = [
        _compute_bands(encoded.dictionary[rows], seed)
        for rows in iter_slices(encoded.dictionary, _BYTES_PER_SLICE)
    ]
    return np.concatenate([np.empty((0, BANDS), np.int64), *chunks])[
        encoded.indices.to_numpy()
    ]


def _compute_bands(texts: pa.Array, seed: int) -> np.ndarray:
    """Return a matrix with one row of bands per text."""
    return (
        _sample_random_walk(*_encode_texts(texts), seed)
        .T.copy()
        .view(">i8")
        .astype(np.int64)
    )


def _sample_random_walk(
    buffer: np.ndarray, starts: np.ndarray, seed: int
) -> np.ndarray:
    """Run the random walks and return a matrix with one column of samples per text."""
    replacements = _reservoir_draws(2 * seed)
    samples = np.zeros((BANDS * SAMPLES_PER_BAND, len(starts)), np.uint8)
    active = np.arange(len(starts))
    positions = np.repeat(starts[:, None], WALKS, axis=1)
    for first_step in count(0, _STEPS_PER_CHUNK):
        unfinished = buffer.take(positions).any(axis=1)
        active = active[unfinished]
        positions = positions[unfinished]
        if not active.size:
            return samples
        masks = splitmix64((seed << 48) + first_step + np.arange(_STEPS_PER_CHUNK))
        for step, mask, salt in zip(
            count(first_step), masks, splitmix64(masks).astype(np.uint8)
        ):
            # Positions are always in bounds; wrap mode is only used because it is faster than bounds checking.
            characters = buffer.take(positions, mode="wrap")
            for sample in replacements.get(step, ()):
                emitted = characters[:, sample // _SAMPLES_PER_WALK]
                samples[sample, active[emitted > 0]] = emitted[emitted > 0] ^ salt
            # The parity of the randomly masked bits is pairwise independent across characters, and 0 at a terminator.
            positions += (
                np.bitwise_count((characters.view(np.uint64) & mask).view(np.uint8)) & 1
            )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of zero-terminated texts, with characters mapped to 1-255, and each text's start offset."""
    encoded = []
    for text in map(str, texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        encoded.append(np.append((code_points % 255 + 1).astype(np.uint8), np.uint8(0)))
    return (
        np.concatenate(encoded),
        counts_to_offsets(np.fromiter(map(len, encoded), np.int64))[:-1],
    )


def _reservoir_draws(seed: int) -> dict[int, list[int]]:
    """Map each step to the reservoir samples it replaces. Step j replaces each sample with probability 1 / (j + 1)."""
    replacements = defaultdict(list)
    samples = np.arange(BANDS * SAMPLES_PER_BAND)
    steps = np.zeros_like(samples)
    rng_state = splitmix64(~((seed << 48) + samples))
    while samples.size:
        for step, sample in zip(steps.tolist(), samples.tolist()):
            replacements[step].append(sample)
        next_steps = (steps + 1) / (((rng_state >> 11) + 1) / 2**53)
        in_range = next_steps < 2**31
        samples = samples[in_range]
        steps = next_steps[in_range].astype(np.int64)
        rng_state = splitmix64(rng_state[in_range])
    return replacements
