"""Validate suffix sorting and byte-level deduplication against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderdock.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from orderdock.llm.suffix_dedup import remove_repeated_bytes, repeated_strings
from orderdock.llm.units import ByteUnits
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_corpus_with_duplicates
from tests.support import collect_dicts

# Repeating a small alphabet yields common prefixes much longer than the difference cover's period.
REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"ab\0c "]), st.integers(1, 150)
    ),
    max_size=6,
).map(lambda parts: b"".join(pattern * count for pattern, count in parts))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(REPETITIVE_BYTES, st.sampled_from([7, 100, 10_000]))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size)
    buckets = list(sorter.buckets(np.arange(len(text))))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    assert max(map(len, buckets)) <= bucket_size


@settings(deadline=None, max_examples=60)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.sampled_from([1, 30, 130, 200]),
)
def test_repeated_strings_match_brute_force(chunks, length):
    actual_mask = [False] * sum(map(len, chunks))
    for start, end in zip(*repeated_strings(ByteUnits(pa.array(chunks)), length)):
        actual_mask[start:end] = [True] * length
    expected_masks = brute_force.compute_repeat_masks(
        dict(enumerate(chunks)), length, keep_first=False
    )
    assert actual_mask == sum(expected_masks.values(), [])


@pytest.mark.parametrize("min_bytes, bucket_pieces", [(400, 1000), (150, 2)])
def test_removes_every_occurrence_of_duplicate_substrings(
    spark, as_if_huge, min_bytes, bucket_pieces
):
    texts = generate_corpus_with_duplicates()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    repeat_masks = brute_force.compute_repeat_masks(
        encoded, min_bytes, keep_first=False
    )
    rows = collect_dicts(
        remove_repeated_bytes(documents(spark, texts), min_bytes, bucket_pieces)
    )
    assert sorted(rows, key=lambda row: row["doc_id"]) == [
        {
            "doc_id": doc_id,
            "n_bytes": len(doc_bytes),
            "n_removed": sum(repeat_masks[doc_id]),
            "spans": brute_force.runs(repeat_masks[doc_id]),
            "kept": bytes(
                byte
                for byte, is_removed in zip(doc_bytes, repeat_masks[doc_id])
                if not is_removed
            ),
        }
        for doc_id, doc_bytes in sorted(encoded.items())
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, {})).collect() == []
