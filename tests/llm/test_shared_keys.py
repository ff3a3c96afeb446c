"""Tests for word hashing and duplicate key detection."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderdock.llm.lempel_ziv import duplicate_spans
from orderdock.llm.repeats import RepeatSearch
from orderdock.llm.shared_keys import find_rows_with_duplicate_key
from orderdock.llm.units import WordUnits
from tests.support import create_df, settings, collect_sorted_tuples

SCHEMA = "id bigint, key bigint, copies int"


def shared(df, count_column=None):
    def passthrough(batches):
        return (batch.columns for batch in batches)

    return find_rows_with_duplicate_key(df, passthrough, SCHEMA, "key", count_column)


def test_returns_exactly_the_rows_with_duplicate_keys(spark):
    keys = [
        *(n * n % 4999 - 2000 for n in range(3000)),
        -(2**63),
        2**63 - 1,
        -(2**63),
        7,
        7,
    ]
    rows = [(n, key, 1 + (n % 50 == 0)) for n, key in enumerate(keys)]
    key_counts = Counter(keys)
    df = create_df(spark, SCHEMA, rows).repartition(3)
    assert collect_sorted_tuples(shared(df)) == [
        row for row in rows if key_counts[row[1]] > 1
    ]
    assert collect_sorted_tuples(shared(df, "copies")) == [
        row for row in rows if key_counts[row[1]] * row[2] > 1
    ]
    assert shared(df.limit(0)).isEmpty()


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 600_000, 1, 2).selectExpr(
        "id", "5L AS key", "1 AS copies"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = collect_sorted_tuples(
            shared(skewed_df).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 600_000 and max(
        partition_sizes
    ) < (150_000,)


def test_unmatched_chunks_are_dropped_in_one_shuffle_without_join(spark, as_if_huge):
    text = " ".join(map(str, range(20))).encode()
    rows = [(1, 0, text), (2, 0, text), (3, 0, text[::-1])]
    source_df = create_df(spark, "doc_id bigint, origin int, data binary", rows)
    chunks_df = RepeatSearch(WordUnits, 20, duplicate_spans, True)._pieces_with_company(
        source_df, 13
    )
    plan = chunks_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert collect_sorted_tuples(chunks_df, "doc_id") == [(1,), (2,)]


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = ["a" * n for n in range(1, 80)]
    words += [
        w[:pos] + c + w[pos + 1 :]
        for w in words
        for pos in range(len(w))
        for c in "b\0"
    ]
    word_hashes = WordUnits(
        pa.array([" ".join(words), None, "\n\t".join(reversed(words))])
    ).symbols.tolist()
    assert word_hashes == word_hashes[::-1] and len(set(word_hashes)) == len(words)
    assert len(WordUnits(pa.array(["", None])).symbols) == 0


def test_ngram_digests_match_only_for_equal_ngrams():
    letters = "".join("ab"[n.bit_count() % 2] for n in range(200))
    ranges = [
        (start, start + length) for start in range(160) for length in range(1, 41)
    ]
    digests = WordUnits.digests(
        WordUnits(pa.array([" ".join(letters)])).symbols, *np.array(ranges).T
    )
    ngrams = [letters[start:end] for start, end in ranges]
    assert len(set(ngrams)) == len(set(digests)) == len(set(zip(ngrams, digests)))
