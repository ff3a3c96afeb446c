"""Represent a batch of texts as one flat sequence of units: bytes or words."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from orderdock.llm.arrays import flatten_bytes, mix64

# Hashing is vectorized for words up to this many bytes; the few longer ones are hashed one by one.
_SHORT_WORD = 64


class ByteUnits:
    """Byte-level units. Text i spans ``bounds[i]:bounds[i + 1]``; equal units have equal ``symbols``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)
        self.symbols = self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return _extract_slices(self.data, starts, ends)

    @staticmethod
    def digests(
        symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit hash of each slice of ``symbols``."""
        return _hash_slices(symbols, starts, ends)


class WordUnits:
    """Like ``ByteUnits``, for words delimited by ASCII whitespace (space and 0x09 to 0x0D).

    Word j is ``data[starts[j]:ends[j]]``, and its symbol is a 64-bit hash of those bytes.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The hash of each word, seeded with its length and updated in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return blocks[starts] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)

        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths.view(np.uint64)) ^ read_blocks(self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ read_blocks(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        hashes[pending] = _hash_slices(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return _extract_slices(self.data, self.starts[starts], self.ends[ends - 1])

    @staticmethod
    def digests(
        symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit hash of each slice of ``symbols``.

        The symbols are already hashes, so a sum with a random odd weight per position is sufficient.
        """
        lengths = ends - starts
        digests = np.empty(len(starts), np.uint64)
        weights = mix64(
            np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        for length in np.flatnonzero(np.bincount(lengths)):
            slice_idx = np.flatnonzero(lengths == length)
            digests[slice_idx] = (
                sliding_window_view(symbols, length)[starts[slice_idx]]
                @ weights[:length]
            )
        return digests


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    slices = (view[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts))


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
