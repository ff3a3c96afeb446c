"""Validate relative Lempel-Ziv parsing and word-level deduplication against brute force."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderdock.llm.lempel_ziv import ReferenceIndex, duplicate_spans, factorize_greedy
from orderdock.llm.substring_dedup import remove_repeated_passages
from orderdock.llm.units import WordUnits
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_corpus_with_duplicates
from tests.support import collect_dicts, collect_sorted_tuples

PASSAGES = st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=8)


def make_block(passages):
    """Build a ``WordUnits`` block, treating each letter as a separate word."""
    return WordUnits(pa.array([" ".join(passage) for passage in passages]))


@settings(deadline=None)
@given(PASSAGES)
def test_each_factor_is_longest_match_in_earlier_passages(passages):
    block, expected = make_block(passages), []
    for passage_idx, passage in enumerate(passages):
        start = 0
        while start < len(passage):
            prefixes = (
                passage[start:end] for end in range(start + 1, len(passage) + 1)
            )
            match_length = sum(
                any(p in earlier for earlier in passages[:passage_idx])
                for p in prefixes
            )
            expected.append(
                [passage_idx, block.bounds[passage_idx] + start, match_length]
            )
            start += max(match_length, 1)
    index = ReferenceIndex(block.symbols, block.bounds)
    assert (
        sorted(factorize_greedy(index, block.bounds[:-1], block.bounds[1:]).T.tolist())
        == expected
    )


@settings(deadline=None)
@given(PASSAGES, st.integers(1, 6))
def test_spans_cover_every_window_seen_in_earlier_passages(passages, window_size):
    block = make_block(passages)
    expected = {
        block.bounds[passage_idx] + start + offset
        for passage_idx, passage in enumerate(passages)
        for start in range(len(passage) - window_size + 1)
        if any(
            passage[start : start + window_size] in earlier
            for earlier in passages[:passage_idx]
        )
        for offset in range(window_size)
    }
    assert {
        pos
        for span in zip(*duplicate_spans(block, window_size))
        for pos in range(*span)
    } == expected


def test_finds_duplicate_across_factor_boundary():
    starts, ends = duplicate_spans(make_block(["xab", "abcd", "xabcd"]), 4)
    assert list(zip(starts, ends)) == [(8, 12)]


@pytest.mark.parametrize("min_words, bucket_pieces", [(20, 1000), (30, 2)])
def test_keeps_only_first_occurrence(spark, as_if_huge, min_words, bucket_pieces):
    texts = generate_corpus_with_duplicates(1)
    words_by_doc = {
        doc_id: tuple(brute_force.words(text)) for doc_id, text in texts.items()
    }
    repeat_masks = brute_force.compute_repeat_masks(
        words_by_doc, min_words, keep_first=True
    )
    rows = collect_dicts(
        remove_repeated_passages(documents(spark, texts), min_words, bucket_pieces)
    )
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        doc_words, repeat_mask = (
            words_by_doc[row["doc_id"]],
            repeat_masks[row["doc_id"]],
        )
        assert (row["n_words"], row["n_removed"]) == (len(doc_words), sum(repeat_mask))
        assert row["spans"] == brute_force.runs(repeat_mask)
        assert brute_force.words(row["text"]) == [
            w for w, is_removed in zip(doc_words, repeat_mask) if not is_removed
        ]
        assert any(repeat_mask) or row["text"] == texts[row["doc_id"]]
        assert row["odd.name"] == row["kept"] == "clash"


def test_preserves_whitespace_in_retained_text(spark):
    texts = {1: "a b c", 2: "x\n\na  b\tc\ny  z", 3: "w a b c "}
    deduplicated_df = remove_repeated_passages(documents(spark, texts), min_words=3)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, "x\n\ny  z"),
        (3, "w "),
    ]
    plan = (
        deduplicated_df.where("n_removed > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).collect() == []
