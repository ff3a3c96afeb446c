"""Check estimates and the customer sample against exact results, within stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from orderdock.plans.estimates import queries, sketches
from orderdock.plans.maintenance.queries import seed_sample_orders
from orderdock.plans.maintenance.sampling import sample_groups
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    create_df,
    group_by,
    run_query,
    collect_sorted_tuples,
)


@pytest.fixture(params=["empty", "awkward", "sf0.1"])
def data(request, datasets):
    return datasets(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data):
    exact_counts = data.sql("""
        SELECT order_day, span, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT DISTINCT ordered_at::DATE AS order_day, unnest([1, 7, 28]) AS span
              FROM stg_orders)
        JOIN stg_orders ON ordered_at::DATE <= order_day AND ordered_at::DATE > order_day - span
        GROUP BY ALL ORDER BY ALL""").to_pylist()
    estimates = collect_sorted_tuples(
        run_query(queries.approx_active_customers, spark, data)
    )
    for (*exact_fields, estimated_customers), row in zip(
        estimates, exact_counts, strict=True
    ):
        assert exact_fields == [row["order_day"], row["span"], row["orders"]]
        assert abs(estimated_customers - row["customers"]) <= max(
            2, 0.05 * row["customers"]
        )


def assert_quantiles_within_tolerance(quantiles_df, orders):
    amounts_by_period = {}
    for order in sorted(orders, key=lambda order: order["amount"]):
        for period in ("(all)", order["ordered_at"].isoformat()[:7]):
            amounts_by_period.setdefault(period, []).append(order["amount"])
    rows = collect_sorted_tuples(quantiles_df)
    assert [row[:2] for row in rows] == [
        (p, n) for p in sorted(amounts_by_period) for n in (1, 25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for period, percentile, n, amount in rows:
        min_rank = bisect_left(amounts_by_period[period], amount) + 1
        max_rank = bisect_right(amounts_by_period[period], amount)
        nearest_rank = min(max(round(n * percentile / 100), min_rank), max_rank)
        assert n == len(amounts_by_period[period]) and min_rank <= max_rank
        assert abs(nearest_rank - n * percentile / 100) <= 0.002 * n + 1


def test_amount_quantiles_are_input_values_within_rank_tolerance(spark, data):
    quantiles_df = run_query(queries.approx_amount_quantiles, spark, data)
    assert_quantiles_within_tolerance(quantiles_df, data["stg_orders"])


def test_quantiles_distinguish_decimals_beyond_double_precision(spark):
    orders = [
        {"amount": 1000 + n * Decimal("1e-18"), "ordered_at": at("2026-01-01")}
        for n in range(900)
    ]
    orders_df = create_df(spark, "amount decimal(38,18), ordered_at timestamp", orders)
    assert_quantiles_within_tolerance(
        sketches.estimate_amount_quantiles(orders_df, (1, 25, 50, 75, 95, 99)), orders
    )


def assert_hot_keys_within_tolerance(hot_keys, exact_counts):
    total = exact_counts.total()
    assert {key for key, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in hot_keys
    }
    for key, estimate, keyed_row_count in hot_keys:
        assert keyed_row_count == total
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_hot_message_keys(spark, data):
    keys = (message["customer_key"] for message in data["order_messages"])
    hot_keys = collect_sorted_tuples(
        run_query(queries.approx_hot_message_keys, spark, data)
    )
    assert_hot_keys_within_tolerance(
        hot_keys, Counter(key for key in keys if key is not None)
    )


def test_hot_keys_near_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 330 < 30 THEN id % 330
                  WHEN id % 1101 < 99 THEN 1000 + id % 1101 ELSE id + 5000 END"""
    keys_df = spark.range(0, 600_000, 1, 16).selectExpr(f"{key_expr} AS k")
    exact_counts = Counter(keys_df.toArrow()["k"].to_pylist())
    assert_hot_keys_within_tolerance(
        collect_sorted_tuples(sketches.find_hot_keys(keys_df, "k", 0.002)), exact_counts
    )


def test_sample_is_unbiased_and_includes_all_orders_of_sampled_customers(spark, data):
    sample_df = run_query(seed_sample_orders, spark, data)
    sampled_customers = {row["customer_id"] for row in collect_dicts(sample_df)}
    assert_same_rows(
        sample_df,
        [row for row in data["stg_orders"] if row["customer_id"] in sampled_customers],
    )
    orders_by_customer = group_by(data["stg_orders"], "customer_id")
    all_customers = sorted(orders_by_customer)
    single_order_customers = [
        customer
        for customer in orders_by_customer
        if len(orders_by_customer[customer]) == 1
    ]
    for cohort in (
        all_customers,
        all_customers[: len(all_customers) // 2],
        single_order_customers,
    ):
        sampled_count = len(sampled_customers.intersection(cohort))
        assert abs(sampled_count - 0.05 * len(cohort)) <= 1 + 5 * math.sqrt(
            0.0475 * len(cohort)
        )


def test_sample_membership_is_independent_of_other_rows(spark):
    subset_sample = collect_sorted_tuples(sample_groups(spark.range(1000), "id", 0.05))
    superset_sample_df = sample_groups(spark.range(5000).repartition(3), "id", 0.05)
    assert (
        subset_sample
        and collect_sorted_tuples(superset_sample_df.where("id < 1000"))
        == subset_sample
    )
