"""Tests for multiway differencing and the round trip between documents and packed sequences."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderdock.llm.packing import (
    partition_by_differencing,
    pack_windows,
    pack_documents,
    build_padded_sequences,
    fill_window_gaps,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, numbered, generate_prose
from tests.support import collect_dicts, group_by, collect_sorted_tuples


def make_contiguous_spans(lengths):
    return list(zip(accumulate(lengths, initial=0), lengths))


def ids_of(rows):
    return np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist()


@pytest.mark.parametrize("windows, loads", [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_matches_textbook_partitions(windows, loads):
    assert (
        sorted(
            load
            for load, _ in partition_by_differencing(
                make_contiguous_spans([8, 7, 6, 5, 4]), windows
            )
        )
        == loads
    )


def test_window_count_increases_on_overflow():
    assert len(pack_windows(make_contiguous_spans([6, 6, 6]), 10)) == 3


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 50))
def test_packs_each_token_exactly_once_without_overflow(lengths, min_gap):
    unsplit_windows = pack_windows(make_contiguous_spans(lengths), 50)
    assert sorted(
        span for _, spans in unsplit_windows for span in spans
    ) == make_contiguous_spans(lengths)
    windows = [
        [token for start, length in spans for token in range(start, start + length)]
        for spans in fill_window_gaps(unsplit_windows, 50, min_gap)
    ]
    assert sorted(sum(windows, [])) == list(range(sum(lengths)))
    assert all(0 < len(window) <= 50 for window in windows)
    assert min_gap > 1 or len(windows) == -(-sum(lengths) // 50)


@pytest.mark.parametrize("min_gap, most_padding", [(8, 0.015), (512, 0.05)])
def test_packing_preserves_all_documents_within_padding_limit(
    spark, min_gap, most_padding
):
    rng = Random(6)
    lengths = [20_000, *(rng.randint(1, 250) for _ in range(400))]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            "a" + " a" * 510,
            *(generate_prose(rng, n) for n in lengths),
        ]
    )
    docs = documents(spark, texts)
    expected_tokens = brute_force.tokenize_texts(texts, 1)
    packed = pack_documents(docs, 1, 512, min_gap, pool_bytes=200_000)

    by_document = group_by(collect_dicts(packed.orderBy("start")), "doc_id")
    assert {
        doc_id: ids_of(segments) for doc_id, segments in by_document.items()
    } == expected_tokens
    for doc_id, segments in by_document.items():
        spans = [(segment["start"], segment["length"]) for segment in segments]
        assert spans == make_contiguous_spans(
            [len(segment["ids"]) // 4 for segment in segments]
        )
        assert {segment["doc_tokens"] for segment in segments} == {
            len(expected_tokens[doc_id])
        }
        assert min_gap < 512 or len(segments) == -(-len(expected_tokens[doc_id]) // 512)

    by_sequence = group_by(collect_dicts(packed.orderBy("offset")), "sequence_id")
    assert (
        1 - sum(map(len, expected_tokens.values())) / (512 * len(by_sequence))
        < most_padding
    )
    for sequence in collect_dicts(build_padded_sequences(packed, 50256, 512)):
        segments = by_sequence.pop(sequence["sequence_id"])
        assert [(s["offset"], s["length"]) for s in segments] == make_contiguous_spans(
            sequence["lengths"]
        )
        assert ids_of([sequence]) == ids_of(segments) + [50256] * (
            512 - sum(sequence["lengths"])
        )
    assert not by_sequence

    repacked = pack_documents(docs.repartition(7), 1, 512, min_gap, pool_bytes=200_000)
    assert collect_sorted_tuples(repacked) == collect_sorted_tuples(packed)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, {}), 1).collect() == []
