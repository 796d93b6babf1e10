"""Signature trees over a bounded number of sets, with a dual-tree traversal to find similar pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sheetmill.llm.batches import parent_indices

FAN_OUT = 4

# Node pairs are compared in chunks whose bitmaps total this many 64-bit words.
_WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """One level of a signature tree. Node i's children are the ``FAN_OUT`` nodes starting at i * ``FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    below: TreeLevel | None = None

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        """Build the parent level. Each node stores the OR of its children's bitmaps and their min and max set sizes."""
        starts = np.arange(0, len(self), FAN_OUT)
        min_sizes = np.minimum.reduceat(self.smallest, starts)
        max_sizes = np.maximum.reduceat(self.largest, starts)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts), min_sizes, max_sizes, self
        )


def token_bitmaps(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set. Every shared token gets a dedicated bit, so overlap counts are exact."""
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    keep_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[keep_mask]].astype(np.uint64)
    bitmaps = np.zeros((len(counts), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (parent_indices(counts)[keep_mask], bit_indices // 64),
        np.uint64(1) << bit_indices % 64,
    )
    return bitmaps


def build_leaf_level(bitmaps: np.ndarray, sizes: np.ndarray) -> TreeLevel:
    """Build the leaf level of a tree. Pruning is most effective when similar sets are adjacent."""
    return TreeLevel(bitmaps, sizes, sizes)


def find_similar_leaves(
    left: TreeLevel, right: TreeLevel, threshold_pct: int
) -> np.ndarray:
    """Find leaf pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns a 3 x N array of left indices, right indices and overlaps. A self-join (``left is right``)
    returns each pair once and excludes self-pairs.
    """
    is_self_join = left is right
    while max(len(left), len(right)) > 1:
        left = left.parents()
        right = left if is_self_join else right.parents()
    root = np.zeros(1, np.int64)
    pairs = np.hstack(
        [np.empty((3, 0), np.int64), *_descend(left, right, root, root, threshold_pct)]
    )
    return pairs[:, pairs[0] < pairs[1]] if is_self_join else pairs


def _descend(
    left: TreeLevel,
    right: TreeLevel,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold_pct: int,
) -> Iterator[np.ndarray]:
    """Prune node pairs whose overlap upper bound is too low, then recurse into the remaining pairs' children."""
    common_bits = np.bitwise_count(
        left.bitmaps[left_idx] & right.bitmaps[right_idx]
    ).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(
        common_bits, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    union = (
        np.maximum(left.smallest[left_idx], overlap)
        + np.maximum(right.smallest[right_idx], overlap)
        - overlap
    )
    is_candidate = 100 * overlap >= threshold_pct * union
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    if left.below is None:
        yield np.stack([left_idx, right_idx, overlap[is_candidate]])
        return

    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left_idx = (left_idx[:, None] * FAN_OUT + left_offsets).ravel()
    right_idx = (right_idx[:, None] * FAN_OUT + right_offsets).ravel()
    is_valid = (
        (left_idx < len(left.below))
        & (right_idx < len(right.below))
        & ((left_idx <= right_idx) | (left is not right))
    )
    left_idx = left_idx[is_valid]
    right_idx = right_idx[is_valid]
    chunk_size = max(_WORDS_PER_CHUNK // left.bitmaps.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        yield from _descend(
            left.below,
            right.below,
            left_idx[start : start + chunk_size],
            right_idx[start : start + chunk_size],
            threshold_pct,
        )
