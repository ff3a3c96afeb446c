"""Approximate passage matching using the q-gram lemma (Rasmussen, Stoye, Myers, 2006).

An edit changes at most q of a passage's q-grams, so a match of n characters with e edits preserves
at least n + 1 - q * (e + 1) of them, on at most e + 1 adjacent diagonals. Shared q-grams are
counted in overlapping diagonal bands, so every match is fully contained in one band. Banded
alignment runs only on bands that reach this threshold. The filter has no false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from orderdock.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    ngram_hashes,
    overlap_group_start_mask,
    find_segment_indices,
    run_start_mask,
    deduplicate_sorted,
)

_SPACE = ord(" ")
_NO_CHARACTER = 0

# Batch size limits that bound memory use: characters scanned, q-gram hits, and alignments.
_STRETCH = 2**17
_HITS = 2**20
_ALIGNMENT_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria, with lengths measured in normalised characters.

    Each item is split into passages: sliding windows of ``passage_chars`` at step ``stride``, plus
    a window aligned to the item's end. A shorter item is a single passage. The maximum edit
    distance is ``error_rate`` times the passage length, rounded down. Items under ``min_chars``
    are skipped because they are too short to distinguish contamination from a chance match.
    """

    passage_chars: int = 80
    stride: int = 8
    error_rate: float = 0.08
    min_chars: int = 30
    q: int = 8

    def __post_init__(self):
        if not (0 < self.q <= self.min_chars <= self.passage_chars and self.stride > 0):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars and a positive stride"
            )
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if self.error_rate < 0 or self.least_hits(lengths).min() < 1:
            raise ValueError(
                "at this error rate a match need not keep any q-gram; lower q"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(np.round(lengths * self.error_rate, 9)).astype(np.int64)

    def least_hits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


class NormalisedTexts:
    """Concatenated, lowercased texts with each non-alphanumeric run collapsed to one space."""

    def __init__(self, texts: Sequence[str]):
        self._raw_bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        folded = _build_case_fold_table().take(code_points)
        self._kept = folded != _SPACE
        self._kept[1:] |= self._kept[:-1].copy()
        self.chars = folded[self._kept]
        self.bounds = lengths_to_offsets(
            np.add.reduceat(self._kept, self._raw_bounds[:-1], dtype=np.int64)
        )
        # Exclude the single trailing space that follows every non-empty text.
        self.ends = np.maximum(self.bounds[1:] - 1, self.bounds[:-1])

    def raw_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalised positions back to offsets within the original texts."""
        return np.flatnonzero(self._kept)[positions] - self._raw_bounds[text_idx]


class PassageIndex:
    """Inverted q-gram index over the items' passages, for searching text of any size."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._items = NormalisedTexts(items)
        starts = self._items.bounds[:-1]
        ends = self._items.ends
        self._lengths = np.minimum(ends - starts, rule.passage_chars)
        self._least_hits = rule.least_hits(self._lengths)
        # A band is two adjacent diagonal bins, each at least as wide as the maximum edit distance.
        self._bin_bits = int(rule.budget(np.array(rule.passage_chars))).bit_length()

        searchable = self._lengths >= rule.min_chars
        self._fewest_hits = int(
            self._least_hits[searchable].min(initial=rule.passage_chars)
        )
        item_idx, item_positions = expand_ranges(
            starts, np.where(searchable, ends - rule.q + 1, 0)
        )
        self._slot_bits = min(len(item_positions).bit_length() + 4, 24)
        slots = self._slots(self._items.chars)[item_positions]
        order = np.argsort(slots, kind="stable")
        self._owners = item_idx[order]
        self._places = item_positions[order]
        counts = np.bincount(slots, minlength=2**self._slot_bits)
        self._occupied = counts > 0
        self._slot_bounds = lengths_to_offsets(counts).astype(np.int32)

    def matches(self, texts: NormalisedTexts) -> np.ndarray:
        """Return a (5, n) array of passage matches: text index, item index, start, end, edits."""
        results = [np.empty((6, 0), np.int64)]
        for start in range(0, len(texts.chars), _STRETCH):
            for hits in self._hits(texts.chars, start, start + _STRETCH):
                candidates = self._candidates(texts, *hits)
                for offset in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                    results.append(
                        self._align(
                            texts,
                            *candidates[:, offset : offset + _ALIGNMENT_BATCH_SIZE],
                        )
                    )
        alignments = np.concatenate(results, axis=1)

        # Keep only the best alignments, since adjacent bands may align the same occurrence.
        alignments = alignments[:, np.lexsort(alignments[[2, 5]])]
        _, _, starts, ends, edits, passages = alignments
        is_group_start = overlap_group_start_mask(passages, starts, ends)
        min_edits = np.minimum.reduceat(edits, np.flatnonzero(is_group_start))
        return alignments[:5, edits == min_edits[np.cumsum(is_group_start) - 1]]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions can increase hit counts but never reduce them."""
        return (ngram_hashes(chars, self._rule.q) >> 64 - self._slot_bits).view(
            np.int64
        )

    def _hits(
        self, chars: np.ndarray, start: int, stop: int
    ) -> Iterator[Sequence[np.ndarray]]:
        """Yield text positions and index entries of hits for matches starting in [start, stop)."""
        slots = self._slots(chars[start : stop + 2 * self._rule.passage_chars])
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_bounds.take(slots)
        slot_ends = self._slot_bounds.take(slots + 1)
        if (
            slot_ends - slot_starts
        ).sum() > _HITS and stop - start > self._rule.passage_chars:
            middle = (start + stop) // 2
            yield from self._hits(chars, start, middle)
            yield from self._hits(chars, middle, stop)
        elif len(positions):
            position_idx, entries = expand_ranges(slot_starts, slot_ends)
            yield start + positions[position_idx], entries

    def _candidates(
        self, texts: NormalisedTexts, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return a (4, n) array of candidate bands: text, item, passage start, lowest diagonal."""
        items, item_positions = self._owners.take(entries), self._places.take(entries)
        bins = (positions - item_positions) >> self._bin_bits
        meets_threshold = self._in_full_band(items << 32 | bins - bins.min() + 1)
        if not meets_threshold.any():
            return np.empty((4, 0), np.int64)

        # Count each hit toward both of its bands and every passage that covers it.
        positions, items, item_positions, bins = (
            a[meets_threshold] for a in (positions, items, item_positions, bins)
        )
        hits = np.tile(
            [
                find_segment_indices(positions, texts.bounds),
                items,
                bins,
                item_positions,
            ],
            2,
        )
        hits[2, len(bins) :] -= 1
        text_idx, items, bands, item_positions = hits[:, np.lexsort(hits[::-1])]
        is_group_start = run_start_mask(text_idx, items, bands)
        first_hits = np.flatnonzero(is_group_start)
        last_hits = np.flatnonzero(np.roll(is_group_start, -1))
        group_idx, starts = self._passages_over(
            items[first_hits], item_positions[first_hits], item_positions[last_hits]
        )

        keys = np.cumsum(is_group_start) - 1 << 32 | item_positions
        search_keys = group_idx << 32 | starts
        text_idx, items, bands = (
            a[first_hits[group_idx]] for a in (text_idx, items, bands)
        )
        num_qgrams = self._lengths[items] - self._rule.q + 1
        hit_counts = np.searchsorted(keys, search_keys + num_qgrams) - np.searchsorted(
            keys, search_keys
        )
        candidates = np.stack([text_idx, items, starts, bands << self._bin_bits])
        return candidates[:, hit_counts >= self._least_hits[items]]

    def _in_full_band(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the hits, keyed by item and bin, whose band meets the hit threshold."""
        sorted_keys = np.append(np.sort(keys), np.full(self._rule.passage_chars, 2**62))
        lookahead_keys = sorted_keys[self._fewest_hits - 1 :][: len(keys)]
        candidate_idx = np.flatnonzero(lookahead_keys - sorted_keys[: len(keys)] <= 1)
        min_hits = self._least_hits[sorted_keys[candidate_idx] >> 32]
        meets_threshold = (
            sorted_keys[candidate_idx + min_hits - 1] - sorted_keys[candidate_idx] <= 1
        )
        bands = deduplicate_sorted(sorted_keys[candidate_idx[meets_threshold]])
        if not len(bands):
            return np.zeros(len(keys), bool)
        distance = keys - bands[np.maximum(find_segment_indices(keys, bands), 0)]
        return (distance == 0) | (distance == 1)

    def _passages_over(
        self, items: np.ndarray, first_positions: np.ndarray, last_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and start of each passage that may overlap the given item spans."""
        item_starts = self._items.bounds[items]
        lengths = self._lengths[items]
        max_offsets = self._items.ends[items] - lengths - item_starts
        stride = self._rule.stride
        span_idx, steps = expand_ranges(
            np.maximum(first_positions - item_starts - lengths, 0) // stride,
            -(-np.minimum(last_positions - item_starts, max_offsets) // stride) + 1,
        )
        return span_idx, item_starts[span_idx] + np.minimum(
            steps * stride, max_offsets[span_idx]
        )

    def _align(
        self,
        texts: NormalisedTexts,
        text: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Align each whole passage to its best substring using banded edit distance, row by row.

        Each DP cell encodes ``edits * width`` plus the diagonal on which its alignment started.
        """
        width = 2 << self._bin_bits
        lengths = self._lengths[items]
        band_starts = starts + diagonals
        positions = band_starts[:, None] + np.arange(lengths.max() + width)
        text_starts = texts.bounds[text]
        text_ends = texts.ends[text]
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        text_chars = np.where(
            in_bounds, texts.chars.take(positions, mode="clip"), _NO_CHARACTER
        )

        costs = np.tile(np.arange(width), (len(items), 1))
        gap_costs = np.arange(width) * width
        for row in range(lengths.max()):
            query_chars = self._items.chars.take(starts + row, mode="clip")[:, None]
            next_costs = (
                costs + (text_chars[:, row : row + width] != query_chars) * width
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + width, out=next_costs[:, :-1])
            next_costs = (
                np.minimum.accumulate(next_costs - gap_costs, axis=1) + gap_costs
            )
            costs = np.where((row < lengths)[:, None], next_costs, costs)

        edits, start_diagonals = np.divmod(costs.min(axis=1), width)
        end_diagonals = width - 1 - (costs // width)[:, ::-1].argmin(axis=1)
        span = np.clip(
            [band_starts + start_diagonals, band_starts + lengths + end_diagonals],
            text_starts,
            text_ends,
        )
        return np.stack([text, items, *span, edits, starts])[
            :, edits <= self._rule.budget(lengths)
        ]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )
