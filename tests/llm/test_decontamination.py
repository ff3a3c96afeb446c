"""Tests for the q-gram filter (checked against unbanded alignment) and benchmark passage matching."""

from __future__ import annotations

from random import Random

import pytest

from orderdock.llm import qgram_filter
from orderdock.llm.corpus import TABLES
from orderdock.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    decontaminate,
)
from orderdock.llm.qgram_filter import MatchRule, NormalisedTexts, PassageIndex
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_dicts, create_df, collect_sorted_tuples


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "x", "x" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "seed, rate, q", [(0, 0.1, 5), (1, 0.2, 3), (2, 0, 8), (3, 0.13, 4)]
)
def test_qgram_filter_has_no_false_negatives_or_positives(monkeypatch, seed, rate, q):
    monkeypatch.setattr(qgram_filter, "_STRETCH", 200)
    monkeypatch.setattr(qgram_filter, "_HITS", 100)
    rng = Random(seed)
    rule = MatchRule(30, 7, rate, 15, q)
    items = [*(generate_prose(rng, count) for count in (1, 3, 4, 6, 9)), "", "la " * 14]
    texts = [text[:60] for text in EDGE_CASE_TEXTS[1:]]
    for item in items[:5] * 8:
        edited_item = apply_random_edits(rng, item.ljust(9), rng.randint(0, 7))
        texts.append(
            generate_prose(rng, rng.randint(0, 2))
            + edited_item
            + generate_prose(rng, seed % 2)
        )
    texts += [items[4][:25], items[4][25:]]

    min_edits = {}
    for text, item, _, _, edits in (
        PassageIndex(items, rule).matches(NormalisedTexts(texts)).T
    ):
        min_edits[text, item] = min(edits, min_edits.get((text, item), edits))
    assert min_edits == {
        (t, i): edits
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if (edits := brute_force.fewest_edits(text, item, rule)) is not None
    }


def test_match_rule_rejects_settings_that_allow_false_negatives():
    with pytest.raises(ValueError, match="lower q"):
        MatchRule(error_rate=0.2, q=8)


@pytest.fixture
def leaks(spark):
    rng = Random(5)
    first = generate_prose(rng, 40)
    second = generate_prose(rng, 60)
    items = [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")]
    texts = {
        1: f"🙂 ¿? {first} ... {generate_prose(rng, 30)}",
        2: first.upper().replace(" ", "!! "),
        3: f"{generate_prose(rng, 60_000)} {apply_random_edits(rng, second, 9)}",
        4: f"{second[100:210]} {generate_prose(rng, 50)} {first} {generate_prose(rng, 50)} {first}",
        5: f"{first[:50]} {generate_prose(rng, 50)}",
        **dict(enumerate(EDGE_CASE_TEXTS, 6)),
    }
    return texts, documents(spark, texts), create_df(spark, TABLES["benchmark"], items)


def test_finds_exact_fuzzy_and_partial_matches(leaks):
    texts, docs, benchmark = leaks
    matches = find_benchmark_matches(docs, benchmark)
    expected_pairs = [(1, 1), (2, 1), (3, None), (4, None), (4, 1), (4, 1)]
    assert collect_sorted_tuples(matches, "doc_id", "item_id") == expected_pairs
    (exact_match,) = collect_dicts(matches.where("doc_id = 1"))
    assert texts[1][
        exact_match["start"] : exact_match["end"]
    ] == benchmark.first().text.rstrip(".,")
    assert collect_sorted_tuples(
        find_benchmark_matches(docs, benchmark, block_chars=300)
    ) == collect_sorted_tuples(matches)

    report = collect_sorted_tuples(
        build_contamination_report(docs, matches), "doc_id", "contaminated", "n_items"
    )
    assert report == [(d, d <= 4, (d <= 4) + (d == 4)) for d in sorted(texts)]


def test_decontaminate_preserves_clean_documents(leaks):
    texts, docs, benchmark = leaks
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == [
        (d, texts[d]) for d in sorted(texts) if d > 4
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)
    assert decontaminate(docs.limit(0), benchmark).collect() == []
