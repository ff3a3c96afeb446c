"""Remove long byte substrings that occur more than once in a corpus, using suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderdock.llm.arrays import to_binary_array, lengths_to_offsets, expand_ranges
from orderdock.llm.corpus import select_document_texts
from orderdock.llm.repeats import PIECES_PER_BUCKET, SPANS_TYPE, RepeatSearch, Spans
from orderdock.llm.suffix_array import SuffixSorter, sliding_substrings
from orderdock.llm.tasks import Columns, batch_column
from orderdock.llm.units import ByteUnits

# Adjacent suffixes are compared this many bytes at a time.
_COMPARED_BYTES = 100


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries.

    Returns one row per document with ``doc_id``, ``n_bytes`` and ``n_removed`` (in UTF-8 bytes),
    the removed ``spans`` as merged, half-open byte ranges, and the remaining bytes in ``kept``.
    That column is binary because a span may split a multi-byte character. Null, empty and short
    texts have no spans. ``bucket_pieces`` limits the work per task and does not affect the result.
    """
    texts_df = select_document_texts(docs)
    search = RepeatSearch(ByteUnits, min_bytes, repeated_strings, False, bucket_pieces)
    schema = f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    result_col = batch_column(docs.sparkSession, _cut_bytes, schema, "text", "spans")
    joined_df = texts_df.join(search.spans(texts_df), "doc_id", "left")
    return joined_df.select("doc_id", result_col.alias("cut")).select("doc_id", "cut.*")


def repeated_strings(block: ByteUnits, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the spans of duplicate ``length``-byte substrings from adjacent suffix array entries."""
    _, suffixes = expand_ranges(block.bounds[:-1], block.bounds[1:] - length + 1)
    step = min(length, _COMPARED_BYTES)
    substrings = sliding_substrings(block.data, step)
    is_duplicate = np.zeros(len(block.data), bool)
    prev_suffix = suffixes[:0]
    for bucket in SuffixSorter(block.data).buckets(suffixes):
        sorted_suffixes = np.concatenate([prev_suffix, bucket])
        prev_suffix = bucket[-1:]
        left = sorted_suffixes[:-1]
        right = sorted_suffixes[1:]
        for offset in [*range(0, length - step, step), length - step]:
            is_match = substrings[left + offset] == substrings[right + offset]
            left, right = left[is_match], right[is_match]
        is_duplicate[left] = is_duplicate[right] = True
    starts = np.flatnonzero(is_duplicate)
    return starts, starts + length


def _cut_bytes(texts: pa.Array, found: pa.Array) -> Columns:
    units = ByteUnits(texts)
    spans = Spans.from_column(found, units.bounds)
    n_bytes = np.diff(units.bounds)
    n_removed = spans.covered()
    deduped_texts = to_binary_array(
        units.data[spans.outside()], lengths_to_offsets(n_bytes - n_removed)
    )
    return n_bytes, n_removed, spans.to_column(), deduped_texts
