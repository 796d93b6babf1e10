"""Exact, vectorised check of whether pairs of texts are within an edit distance threshold.

For each successive edit count, find the furthest reachable position on each diagonal of the distance matrix
(Ukkonen, 1985). The cost is therefore quadratic in the number of edits rather than in the text length.
Pairs with similar thresholds are processed together.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sheetmill.llm.batches import counts_to_offsets

_CHARACTERS_PER_EXTENSION = 128

# The diagonals processed in one block should fit in a CPU core's cache.
_DIAGONALS_PER_BLOCK = 1 << 15
_PRUNE_INTERVAL_EDITS = 8


def within_edit_threshold(
    text: str, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, max_share: float
) -> np.ndarray:
    """Check whether the edit distance of texts ``a[i]`` and ``b[i]`` is at most ``max_share`` times the longer length.

    ``text`` is the concatenation of all texts, and ``lengths`` gives the length of each.
    """
    a, b = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
    max_edits = (lengths[b] * max_share).astype(np.int64)
    candidates = np.flatnonzero(lengths[b] - lengths[a] <= max_edits)
    candidates = candidates[np.argsort(max_edits[candidates], kind="stable")]
    packed = _PackedText(text)
    offsets = counts_to_offsets(lengths)
    is_match = np.zeros(len(a), bool)
    for block in _iter_blocks(max_edits[candidates]):
        pairs = candidates[block]
        is_match[pairs] = _extend_diagonals(
            packed,
            offsets[np.stack([a[pairs], a[pairs] + 1, b[pairs], b[pairs] + 1])],
            max_edits[pairs],
        )
    return is_match


class _PackedText:
    """Text dictionary-encoded with the smallest integer type, so that one word comparison covers several characters."""

    def __init__(self, text: str):
        code_points = np.frombuffer(
            (text + " " * _CHARACTERS_PER_EXTENSION).encode("utf-32-le"), "<u4"
        )
        ranks = np.cumsum(np.bincount(code_points) > 0) - 1
        symbols = ranks.astype(np.min_scalar_type(ranks[-1])).take(code_points)
        self.symbol_shift = np.uint8(2 + symbols.itemsize.bit_length())
        self.words = np.ndarray(
            len(text) + 1, "<u4", symbols, strides=symbols.strides
        ).copy()
        self.windows = sliding_window_view(symbols, _CHARACTERS_PER_EXTENSION)

    def slide(
        self, positions: np.ndarray, shifts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Advance ``positions`` in place, up to ``ends``, while the characters match those at ``positions + shifts``."""
        differences = self.words.take(positions, mode="clip")
        differences ^= self.words.take(positions + shifts, mode="clip")
        active = np.flatnonzero(differences == 0)
        positions += (
            np.bitwise_count(~differences & (differences - 1)) >> self.symbol_shift
        )
        while (active := active[positions[active] < ends[active]]).size:
            current = positions[active]
            mismatches = (
                self.windows[current]
                != self.windows[np.maximum(current + shifts[active], 0)]
            )
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            positions[active] = current + match_lengths
            active = active[match_lengths == _CHARACTERS_PER_EXTENSION - 1]
        np.minimum(positions, ends, out=positions)


def _iter_blocks(max_edits: np.ndarray) -> Iterator[slice]:
    """Split ascending edit thresholds into blocks with similar values and a bounded number of diagonals."""
    start = 0
    while start < len(max_edits):
        similar_end = np.searchsorted(
            max_edits, max_edits[start] * 3 // 2 + _PRUNE_INTERVAL_EDITS
        )
        end = min(
            similar_end,
            start
            + 1
            + _DIAGONALS_PER_BLOCK // (max_edits[start] + _PRUNE_INTERVAL_EDITS),
        )
        yield slice(start, end)
        start = end


def _extend_diagonals(
    packed: _PackedText, offsets: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair is within its edit threshold. ``offsets`` holds the start and end of both texts."""
    start, end, other_start, other_end = offsets
    main_diagonal = max_edits.max() + 1
    targets = main_diagonal + (other_end - other_start) - (end - start)
    shifts = np.arange(-main_diagonal, main_diagonal + 1)[:, None] + (
        other_start - start
    )
    ends = np.minimum(end, other_end - shifts)
    furthest = np.tile(start - 1, (len(shifts), 1))
    pairs = np.arange(len(max_edits))
    is_match = np.zeros(len(max_edits), bool)
    for min_edits in range(0, main_diagonal, _PRUNE_INTERVAL_EDITS):
        active = np.flatnonzero(~is_match[pairs] & (min_edits <= max_edits))
        if not active.size:
            break
        if 4 * active.size <= 3 * pairs.size:
            state = (pairs, max_edits, targets, end, shifts, ends, furthest)
            pairs, max_edits, targets, end, shifts, ends, furthest = (
                array.take(active, axis=-1) for array in state
            )
        min_diagonal = (targets - max_edits).min()
        max_diagonal = (targets + max_edits).max()
        target_cells = targets * len(pairs) + np.arange(len(pairs))
        for edits in range(
            min_edits, min(min_edits + _PRUNE_INTERVAL_EDITS, max_edits.max() + 1)
        ):
            # Diagonals outside this band cannot reach any target diagonal with the remaining edits.
            low = max(main_diagonal - edits, min_diagonal + edits)
            high = min(main_diagonal + edits, max_diagonal - edits) + 1
            positions = np.maximum(furthest[low:high], furthest[low + 1 : high + 1])
            positions += 1
            np.maximum(positions, furthest[low - 1 : high - 1], out=positions)
            packed.slide(
                positions.ravel(), shifts[low:high].ravel(), ends[low:high].ravel()
            )
            furthest[low:high] = positions
            is_match[
                pairs[(furthest.take(target_cells) == end) & (edits <= max_edits)]
            ] = True
    return is_match
