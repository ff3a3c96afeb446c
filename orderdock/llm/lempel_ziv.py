"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) over a block of word sequences.

Each passage is parsed using the preceding passages in its block as the reference: at every step,
the next factor is the longest prefix of the remaining text that occurs in the reference. Each step
is vectorized across all passages.
"""

from __future__ import annotations

import numpy as np

from orderdock.llm.arrays import dense_ranks, prefix_doubling_step, expand_ranges
from orderdock.llm.units import WordUnits


class ReferenceIndex:
    """Suffix array over a block, used to match each passage against the preceding passages."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self._bounds = bounds
        # A unique separator after each passage prevents matches from crossing passage boundaries.
        separators = len(symbols) + np.arange(1, len(bounds))
        ranks = dense_ranks(np.insert(dense_ranks(symbols), bounds[1:], separators))
        self._names = []
        while ranks.max() < len(ranks):
            self._names.append(ranks.astype(np.int32))
            ranks = prefix_doubling_step(ranks, 2 ** (len(self._names) - 1))
        self._ranks = ranks

        # Sparse table for range minimum queries: _earliest[k][r] is the minimum position among
        # ranks r to r + 2**k - 1, or -1 if that range is out of bounds.
        suffix_array = np.full(len(ranks) + 2, -1, np.int32)
        suffix_array[ranks] = np.arange(len(ranks))
        self._earliest = [suffix_array]
        for level in range(len(ranks).bit_length() - 1):
            prev_row = self._earliest[-1]
            next_row = np.full_like(suffix_array, -1)
            np.minimum(
                prev_row[: -(2**level)],
                prev_row[2**level :],
                out=next_row[: -(2**level)],
            )
            self._earliest.append(next_row)

    def longest_matches(
        self, passages: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return, for each start position, the length of the longest match in an earlier passage.

        The best match is the nearest reference suffix on either side in the suffix array.
        """
        positions, reference_end = (
            positions + passages,
            self._bounds[passages] + passages,
        )
        lower = self._ranks[positions]
        upper = self._ranks[positions] + 1
        for level, earliest in reversed(list(enumerate(self._earliest))):
            lower -= (
                earliest[np.maximum(lower - 2**level, 0)] >= reference_end
            ) * 2**level
            upper += (earliest[upper] >= reference_end) * 2**level
        nearest = (self._earliest[0][lower - 1], self._earliest[0][upper])
        return np.maximum(*(self._common_prefix(positions, other) for other in nearest))

    def _common_prefix(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return longest common prefix lengths. Position -1 (the last separator) never matches."""
        lengths = np.zeros(len(positions), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            lengths += (
                ranks[positions + lengths] == ranks[other_positions + lengths]
            ) * 2**level
        return lengths


def factorize_greedy(
    index: ReferenceIndex, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the passage index, start and length of each factor that starts before ``stops``.

    A length of 0 denotes a literal.
    """
    factors = [np.empty((3, 0), np.int64)]
    passages = np.arange(len(starts))
    cursors = starts
    while (is_active := cursors < stops[passages]).any():
        passages = passages[is_active]
        cursors = cursors[is_active]
        lengths = index.longest_matches(passages, cursors)
        factors.append(np.stack([passages, cursors, lengths]))
        cursors = cursors + np.maximum(lengths, 1)
    return np.concatenate(factors, axis=1)


def duplicate_spans(block: WordUnits, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans of at least ``min_words`` found in an earlier passage.

    Long factors qualify directly. However, the greedy parse can split a duplicate span when a
    shorter match starts just before it, so windows that cross a factor boundary are also checked.
    """
    index = ReferenceIndex(block.symbols, block.bounds)
    stops = block.bounds[1:] - min_words + 1
    passages, starts, lengths = factorize_greedy(index, block.bounds[:-1], stops)

    ends = starts + lengths
    factor_idx, window_starts = expand_ranges(
        np.maximum(starts, ends - min_words) + 1, np.minimum(ends, stops[passages])
    )
    starts = np.concatenate([starts, window_starts])
    lengths = np.concatenate(
        [lengths, index.longest_matches(passages[factor_idx], window_starts)]
    )
    meets_min_length = lengths >= min_words
    return starts[meets_min_length], (starts + lengths)[meets_min_length]
