"""Tests for the generic operators on skewed inputs where one key has at least a third of the rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from orderdock.operators import constraints, graph, sequence, skew
from orderdock.operators.asof import asof_join
from orderdock.operators.constraints import ConstraintViolation
from orderdock.operators.markov import compute_absorption_probabilities
from orderdock.operators.quantiles import exact_percentiles
from orderdock.operators.sequence import Sequences
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import (
    deduplicate_by_key,
    preserve_insert_only_columns,
    upsert_rows,
    upsert,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    group_by,
    settings,
    collect_sorted_tuples,
)

SCHEMA = "k string, t int, v bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = Random(2)
    return [
        {
            "k": rng.choice(["hot", "hot", None, f"cold {rng.randrange(300)}"]),
            "t": t or None,
            "v": (
                None if 900 < t < 1900 or rng.random() < 0.3 else rng.randrange(-50, 50)
            ),
        }
        for t in rng.sample(range(3000), 3000)
    ]


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_measures_match_native_window_functions(spark, as_if_huge, skewed, keys):
    df = create_df(spark, SCHEMA, skewed)
    sliced = Sequences.of(df, keys, ["t"]).measure(
        a=sequence.position(),
        b=sequence.running_sum("v"),
        c=sequence.total("v"),
        d=sequence.last_non_null("v"),
        e=sequence.first("v"),
        f=sequence.lag_value("v"),
    )
    sliced = sliced.where("a % 3 != 0").measure(g=sequence.lead_value("v"))
    partition_by = "PARTITION BY k" if keys else ""
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY t) AS a",
        f"sum(v) OVER ({partition_by} ORDER BY t) AS b",
        f"sum(v) OVER ({partition_by}) AS c",
        f"last(v, true) OVER ({partition_by} ORDER BY t) AS d",
        f"first(v) OVER ({partition_by} ORDER BY t) AS e",
        f"lag(v) OVER ({partition_by} ORDER BY t) AS f",
    )
    expected_df = expected_df.where("a % 3 != 0").selectExpr(
        "*", f"lead(v) OVER ({partition_by} ORDER BY t) AS g"
    )
    assert_same_rows(sliced.rows, collect_dicts(expected_df))


def test_hot_key_is_split_across_window_partitions(spark):
    df = spark.range(1_200_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS k", "0 AS t", "id"
    )
    local_row_number = sequence.WindowMeasure(
        "1", "row_number() OVER ({window})", "count(*)", "NULL", combine="{within}"
    )
    numbered_df = Sequences.of(df, ["k"], ["t", "id"]).measure(n=local_row_number).rows
    assert collect_sorted_tuples(numbered_df, "max(n)")[0][0] < 400_000 / 2


def test_row_numbers_are_exact_with_thousands_of_slice_boundaries(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "_SLICES_PER_PARTITION", 2500)
    df = spark.range(0, 60_000, 1, 2)
    numbered_df = Sequences.of(df, [], ["id"]).measure(n=sequence.position()).rows
    assert collect_sorted_tuples(numbered_df, "count_if(n = id + 1)") == [(60_000,)]


def test_percentiles_are_exact(spark, as_if_huge, skewed):
    expected = []
    for key, group in group_by(skewed, "k").items():
        if values := sorted(row["v"] for row in group if row["v"] is not None):
            percentiles = {
                f"p{p}": values[math.ceil(len(values) * p / 100) - 1]
                for p in (1, 50, 100)
            }
            expected.append({"k": key, "group_size": len(values), **percentiles})
    actual_df = exact_percentiles(
        create_df(spark, SCHEMA, skewed), ["k"], "v", p1=1, p50=50, p100=100
    )
    assert_same_rows(actual_df, expected)


def test_asof_join_selects_version_valid_at_event_time(spark, as_if_huge, skewed):
    versions = skewed[:1000]
    events = [
        {"id": n, "k": row["k"], "at": row["t"]}
        for n, row in enumerate(skewed[500:2000])
    ]
    joined_df = asof_join(
        create_df(spark, "id int, k string, at int", events),
        create_df(spark, SCHEMA, versions),
        key=["k"],
        at="at",
        valid_from="t",
        row_id=["id"],
    )

    def get_asof_value(event):
        candidates = [
            v
            for v in versions
            if v["k"] and v["k"] == event["k"] and v["t"] and event["at"]
        ]
        history = [(v["t"], v["v"]) for v in candidates if v["t"] <= event["at"]]
        return max(history)[1] if history else None

    assert_same_rows(
        joined_df, [{**event, "v": get_asof_value(event)} for event in events]
    )


def test_both_upsert_variants_match_row_by_row_upsert(spark):
    rng = Random(3)
    schema = "k int, owner int, v int"

    def sample_values():
        return rng.choice([None, 1, 2]), rng.choice([None, 1, 2, 3])

    rows_by_key = {k: (k, *sample_values()) for k in range(0, 60, 2)}
    updates = [
        (rng.choice([4, rng.randrange(50)]), *sample_values(), n) for n in range(150)
    ]
    target_df = create_df(spark, schema, rows_by_key.values())
    source_df = create_df(spark, f"{schema}, n int", rng.sample(updates, len(updates)))
    for k, owner, v, _ in updates:
        rows_by_key[k] = (k, rows_by_key[k][1] if k in rows_by_key else owner, v)

    upserted_df = upsert(target_df, source_df, ["k"], ["n"], ["owner"])
    changes_df = preserve_insert_only_columns(
        deduplicate_by_key(source_df, ["k"], ["n"], ["owner"]),
        target_df,
        ["k"],
        ["owner"],
    )
    batched_df = target_df
    for batch_df in (source_df.where("n < 70"), source_df.where("n >= 70")):
        batched_df = upsert(batched_df, batch_df, ["k"], ["n"], ["owner"])
    rerun_df = upsert(upserted_df, source_df, ["k"], ["n"], ["owner"])
    for result_df in (
        upserted_df,
        upsert_rows(target_df, changes_df, ["k"]),
        batched_df,
        rerun_df,
    ):
        assert collect_sorted_tuples(result_df) == sorted(rows_by_key.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_huge, skewed, how):
    df = create_df(spark, SCHEMA, skewed + skewed[:1] * 2000)
    join_keys = ["hot", "hot", None, *(f"cold {n}" for n in range(150))]
    lookup_df = create_df(
        spark, "k string, n int", [(key, n) for n, key in enumerate(join_keys)]
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["k"], how),
        collect_dicts(df.join(lookup_df, "k", how)),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 600_000, 1, 32).selectExpr("IF(id % 3 = 0, id, 0) AS id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids_df = skew_safe_join(df, spark.range(600_000), ["id"]).selectExpr(
            "spark_partition_id() AS task"
        )
        assert (
            collect_sorted_tuples(
                partition_ids_df.groupBy("task").count(), "max(count)"
            )[0][0]
            < 400_000 / 2
        )


@pytest.mark.parametrize(
    ("keys", "rule"), [([1, None], "key_null"), ([1, 1], "key_repeated")]
)
def test_primary_key_must_be_non_null_and_unique(spark, keys, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        constraints.require_primary_key(
            create_df(spark, "k int", [(k,) for k in keys]), ["k"]
        )


def test_clusters_and_neighbour_counts_with_long_chains_and_large_overlapping_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "KINDS_PER_BLOCK", 3)
    rng = Random(4)
    groups = [
        *({a, b} for a, b in pairwise(range(1000, 1150))),
        *(set(rng.sample(range(300), size)) for size in (200, 60, 40, 17, 16)),
        *(set(rng.sample(range(500), rng.choice([1, 2, 3]))) for _ in range(150)),
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ] * 2
    memberships = graph.find_shared_groups(
        create_df(spark, "g bigint, m bigint", rows), "g", "m"
    )

    neighbours, clusters = {}, {}
    for group in (group for group in groups if len(group) > 1):
        merged = group.union(*(clusters.get(member, ()) for member in group))
        clusters.update(dict.fromkeys(merged, merged))
        for member in group:
            neighbours.setdefault(member, set()).update(group)
    assert collect_sorted_tuples(graph.assign_clusters(memberships)) == sorted(
        (m, min(c), len(c)) for m, c in clusters.items()
    )
    assert collect_sorted_tuples(graph.count_neighbours(memberships)) == sorted(
        (m, len(n) - 1) for m, n in neighbours.items()
    )


def test_counts_neighbours_in_large_group_without_enumerating_pairs(spark):
    df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS g", "id AS m"
    )
    counts_df = graph.count_neighbours(graph.find_shared_groups(df, "g", "m"))
    assert collect_sorted_tuples(
        counts_df, "count(*)", "min(partners)", "max(partners)"
    ) == [(100_000, 99_999, 99_999)]


@pytest.mark.parametrize("max_matrix_states", [400, 2])
def test_absorption_with_nearly_closed_cycles_closed_cycles_and_dangling_states(
    spark, max_matrix_states
):
    transitions = [
        *[("a", "b", 1.0), ("b", "a", 1e12), ("b", "won", 3.0), ("b", "lost", 1.0)],
        *[("c", "a", 2.0), ("c", "ping", 1.0), ("c", "dead end", 1.0), ("c", "c", 9.0)],
        *[
            ("ping", "pong", 1.0),
            ("pong", "ping", 1.0),
            ("won", "lost", 1.0),
            ("d", "c", 1.0),
        ],
    ]
    transitions_df = create_df(
        spark, "source string, target string, chance double", transitions
    )
    actual_df = compute_absorption_probabilities(
        transitions_df, ["won", "lost"], max_matrix_states
    )
    expected = Counter()
    for state, absorption_prob in {"a": 1, "b": 1, "c": 0.5, "d": 0.5}.items():
        expected.update(
            {
                (state, "won"): 0.75 * absorption_prob,
                (state, "lost"): 0.25 * absorption_prob,
            }
        )
    assert {
        (s, t): prob for s, t, prob in collect_sorted_tuples(actual_df)
    } == pytest.approx(expected, rel=1e-12)
