"""NumPy helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multipliers from SplitMix64: its increment and its two finalizer constants.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIXERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIXERS[1]
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``size`` symbols, in about log2(size) passes."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < size:
        return symbols[:0]
    hashes, length = symbols, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_BASE, length, 2**64)) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + symbols[length:]
            length += 1
    return mix64(hashes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def overlap_group_start_mask(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag ranges that neither overlap nor adjoin an earlier range with the same key.

    The ranges must be sorted by key and start.
    """
    running_max_end = np.maximum.accumulate((keys << 32) + ends)
    mask = np.ones(len(keys), bool)
    mask[1:] = ((keys << 32) + starts)[1:] > running_max_end[:-1]
    return mask


def deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return ranks


def prefix_doubling_step(ranks: np.ndarray, stride: int) -> np.ndarray:
    """Run one prefix doubling step: rerank each position by ``(ranks[i], ranks[i + stride])``."""
    keys = ranks * (len(ranks) + 1)
    keys[:-stride] += ranks[stride:]
    return dense_ranks(keys)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    lengths = np.maximum(ends - starts, 0)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
