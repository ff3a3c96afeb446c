"""Tests for the chosen-path similarity join: recall, and clusters checked against an all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderdock.llm import near_dedup
from orderdock.llm.chosen_path import ChosenPathForest, signature, to_signature_matrix
from orderdock.llm.near_dedup import cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_prose,
    replace_random_words,
)
from tests.support import collect_sorted_tuples


def corpus():
    """Generate a corpus of near duplicates.

    It includes a dense cluster, a cluster near the similarity threshold, a long transitive chain,
    and pairs at and just below the threshold.
    """
    rng = Random(2)
    dense_base = generate_prose(rng, 200)
    borderline_base = generate_prose(rng, 150)
    long_text = generate_prose(rng, 120_000)
    chain = [generate_prose(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    at_threshold, below_threshold = (
        [f"{stem}{n}" for n in range(101)] for stem in ("at", "below")
    )
    return numbered(
        [
            *(
                replace_random_words(rng, dense_base, rng.randint(0, 2))
                for _ in range(80)
            ),
            *(
                replace_random_words(rng, borderline_base, rng.randint(1, 9))
                for _ in range(80)
            ),
            *chain,
            *map(
                " ".join,
                (
                    at_threshold,
                    at_threshold[:81],
                    below_threshold,
                    below_threshold[:80],
                ),
            ),
            *(generate_prose(rng, 60) for _ in range(20)),
            *EDGE_CASE_TEXTS * 2,
            *(long_text, replace_random_words(rng, long_text, 50), "É É", "é é"),
        ]
    )


@pytest.mark.parametrize("shingle_words, leaf_size", [(2, 1), (5, 128)])
def test_clusters_match_all_pairs_comparison(
    spark, monkeypatch, shingle_words, leaf_size
):
    monkeypatch.setattr(near_dedup, "_CELL_SHINGLES", 1000 * leaf_size)
    texts = corpus()
    clusters = cluster_near_duplicates(
        documents(spark, texts), shingle_words, leaf_size=leaf_size
    )
    assert collect_sorted_tuples(clusters) == brute_force.near_duplicate_classes(
        texts, shingle_words, 80
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9), (0.8, 0.999), (0.5, 0.95), (1, 0.99)]
)
def test_pairs_at_threshold_reach_target_recall_at_max_depth(threshold, recall):
    forest = ChosenPathForest(threshold, recall, 6)
    rng = np.random.default_rng(0)
    trials = 500
    collisions = 0
    for _ in range(trials):
        shingle_hashes = rng.integers(2**64, size=200, dtype=np.uint64)
        pair = [
            signature(shingle_hashes),
            signature(shingle_hashes[: int(200 * threshold)]),
        ]
        signatures, (rows, nodes) = to_signature_matrix(pa.array(pair)), forest.roots(2)
        for _ in range(forest.max_depth):
            rows, nodes = forest.children(rows, nodes, signatures)
        signatures_agree = (
            signatures[0] == signatures[1]
        ).sum() >= forest.least_agreement
        collisions += (
            signatures_agree and np.isin(nodes[rows == 0], nodes[rows == 1]).any()
        )
    assert collisions / trials >= recall - 3 * (recall * (1 - recall) / trials) ** 0.5


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, {})).collect() == []
