"""Convert documents to sets of word shingles and compare them by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderdock.llm.arrays import lengths_to_offsets, ngram_hashes, deduplicate_sorted
from orderdock.llm.units import WordUnits


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text shorter than ``shingle_size`` words becomes a single shingle, or none if it has no words.
    """
    words = WordUnits(pc.ascii_lower(texts))
    hashes = ngram_hashes(words.symbols, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            yield deduplicate_sorted(hashes[start : end - shingle_size + 1])
        else:
            yield ngram_hashes(words.symbols[start:end], max(end - start, 1))


class ShingleSetIndex:
    """An index of a few non-empty shingle sets, for comparing a query set against all at once."""

    def __init__(self, labels: Sequence[int], sets: Sequence[np.ndarray]):
        self._labels = np.array(labels)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._shingles, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._groups = np.arange(len(sets))

    def link(self, query: np.ndarray, percent: int) -> list[int]:
        """Return the labels of sets with at least ``percent``% Jaccard similarity to ``query``.

        Matching sets are merged into one connected component. Only one label is returned for sets
        that an earlier query has already connected.
        """
        positions = np.minimum(
            np.searchsorted(self._shingles, query), len(self._shingles) - 1
        )
        in_query = np.zeros(len(self._shingles), bool)
        in_query[positions[self._shingles[positions] == query]] = True
        n_shared = np.add.reduceat(in_query[self._codes], self._starts, dtype=np.int64)
        matches = np.flatnonzero(
            100 * n_shared >= percent * (self._sizes + len(query) - n_shared)
        )
        groups, first_idx = np.unique(self._groups[matches], return_index=True)
        if len(groups) > 1:
            self._groups[np.isin(self._groups, groups)] = groups[0]
        return self._labels[matches[first_idx]].tolist()
