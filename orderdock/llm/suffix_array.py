"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007).

Only a sample of the suffixes is ranked up front. The rest are sorted one bucket at a time by their
first ``PERIOD`` bytes. Ties are broken in constant time, regardless of common prefix length: the
cover guarantees a shift below ``PERIOD`` that maps both to sampled suffixes with known ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderdock.llm.arrays import prefix_doubling_step, run_start_mask

# A minimum difference cover modulo 64: every residue is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

# Maximum number of suffixes sorted at once. Each uses PERIOD bytes of memory during the sort.
SUFFIXES_PER_BUCKET = 2**16

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_SHIFT_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)


def sliding_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """Return an overlapping strided view whose element i is ``text[i:i + length]``, zero-padded."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    return np.ndarray(len(text), f"S{length}", padded, strides=(1,))


class SuffixSorter:
    """Sorts any subset of a text's suffixes, identified by their start positions."""

    def __init__(self, text: np.ndarray, max_bucket_size: int = SUFFIXES_PER_BUCKET):
        self._heads = sliding_substrings(text, PERIOD)
        self._sample_ranks = self._rank_cover_sample(len(text))
        self._bucket_suffixes = max_bucket_size
        self._random = np.random.default_rng(0)

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array in consecutive buckets, materializing only one at a time."""
        if len(suffixes) <= self._bucket_suffixes:
            yield self._sort(suffixes)
            return
        sample = self._sort(
            self._random.choice(suffixes, min(len(suffixes), 31), replace=False)
        )
        pivot = sample[len(sample) // 2]
        chunks = np.array_split(suffixes, -(-len(suffixes) // self._bucket_suffixes))
        is_less = np.concatenate([self._precede(chunk, pivot) for chunk in chunks])
        yield from self.buckets(suffixes[is_less])
        yield from self.buckets(suffixes[~is_less])

    def _rank_cover_sample(self, length: int) -> np.ndarray:
        """Rank sampled suffixes by their first ``PERIOD`` bytes, then refine by prefix doubling.

        Doubling works because a sampled position plus ``PERIOD`` is also in the sample.
        """
        sample = (
            np.arange(0, length + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        positions = sample[sample < length]
        order = (
            len(positions) - 1 - np.argsort(self._heads[positions[::-1]], kind="stable")
        )
        is_new_rank = run_start_mask(self._heads[positions[order]])
        is_new_rank[1:] |= positions[order[:-1]] + PERIOD >= length
        ranks = np.empty(len(positions), np.int64)
        ranks[order] = np.cumsum(is_new_rank)
        stride = len(DIFFERENCE_COVER)
        while ranks.max(initial=0) < len(ranks):
            ranks = prefix_doubling_step(ranks, stride)
            stride = stride * 2
        # Positions past the end get decreasing negative ranks, so a suffix sorts before any longer
        # suffix that has it as a prefix.
        return np.concatenate([ranks, -sample[len(positions) :] - 1])

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes match, returning -1, 0 or 1."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(sample_positions, PERIOD)
        return self._sample_ranks[
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]
        ]

    def _precede(self, suffixes: np.ndarray, pivot: np.integer) -> np.ndarray:
        prefixes = self._heads[suffixes]
        pivot_prefix = self._heads[[pivot]]
        is_less = prefixes < pivot_prefix
        is_tied = prefixes == pivot_prefix
        is_less[is_tied] = self._compare_tied(suffixes[is_tied], pivot) < 0
        return is_less

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by ``PERIOD``-byte prefix, then quicksort all tied groups at once by sample rank."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_group_start = run_start_mask(prefixes[order])
        while not is_group_start.all():
            tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            members = suffixes[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = members[
                group_starts
                + self._random.integers(np.diff(group_starts, append=len(tied)))
            ]
            sort_keys = 3 * group_ids + self._compare_tied(members, pivots[group_ids])
            order = np.argsort(sort_keys, kind="stable")
            suffixes[tied], is_group_start[tied] = members[order], run_start_mask(
                sort_keys[order]
            )
        return suffixes
