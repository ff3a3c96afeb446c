"""Tests for sessionization and basket edge cases, and for mart builds. Events are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from orderdock.operators.constraints import ConstraintViolation
from orderdock.plans.marts import affinity
from orderdock.plans.marts.customers import build_customer_dimension
from orderdock.plans.marts.publish import (
    STAGING_TESTS,
    build_marts,
    build_order_overview,
)
from orderdock.plans.marts.queries import products_bought_together
from orderdock.plans.marts.sessions import build_session_fact
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING
from orderdock.plans.quality.data_tests import get_failures_table_name, store_failures
from tests.brute_force import warehouse as slow
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    count_rows_read,
    collect_sorted_tuples,
)


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark, as_if_huge):
    rng = Random(1)
    event_time = datetime(1969, 12, 31)
    events = []
    gaps_us = [0, 1, 600_000_000, 1_799_999_999, 1_800_000_000, 1_800_000_001]
    for event_id in range(900):
        event_time += timedelta(microseconds=rng.choice(gaps_us))
        event_type = rng.choice(["view", "click", "purchase", "Purchase"])
        value = rng.choice([None, float("nan"), float("-inf"), 2.5])
        events.append(
            (event_id, event_time, min(event_id // 100, 3), event_type, value, None)
        )
    expected = slow.fct_sessions(
        {"events": create_arrow_table("events", events).to_pylist()}
    )
    assert_same_rows(build_session_fact(create_df(spark, "events", events)), expected)


def test_splitting_baskets_into_blocks_preserves_product_pairs(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(affinity, "BLOCK_PRODUCTS", 2)
    data = datasets("sf0.01")
    expected = list(slow.products_bought_together(data))
    assert expected
    assert_same_rows(products_bought_together(spark, data.path), expected)


def test_marts_are_replaced_atomically(spark, warehouse):
    def stage_orders(*orders):
        timestamps = at("2026-03-02"), at("2026-03-01")
        rows = [
            (order_id, 7, status, Decimal("0.005"), *timestamps)
            for order_id, status in orders
        ]
        warehouse.rebuild(STAGING, create_df(spark, STAGING, rows), ORDER_KEY)

    stage_orders((1, "paid"), (2, "paid"))
    build_marts(warehouse)
    stage_orders((3, "lost"))
    assert collect_sorted_tuples(build_marts(warehouse), "failing_rows") == [(1,)] * 3
    stage_orders((4, "paid"), (4, "new"))
    with pytest.raises(ConstraintViolation, match="key_repeated"):
        build_marts(warehouse)
    overview = collect_sorted_tuples(
        build_order_overview(warehouse.snapshot()), "order_id", "failed_tests"
    )
    assert overview == [(3, "status_accepted,amount_whole_cents,ordered_before_loaded")]


@pytest.fixture
def odd_orders(spark, warehouse):
    """Build a synthetic staging table with nulls in every column and a duplicate order."""
    day = at("2026-03-01")
    later_that_day = at("2026-03-01T12:00")
    next_day = at("2026-03-02")
    rows = [
        (1, 7, "paid", Decimal(1), day, next_day),
        (2, 7, None, Decimal("0.001"), later_that_day, next_day),
        *[(3, 7, "lost", Decimal("0.005"), next_day, day)] * 2,
        (4, 8, "", None, None, day),
        (None, None, None, None, next_day, None),
    ]
    return warehouse.rebuild(STAGING, create_df(spark, STAGING, rows), ORDER_KEY)


def test_staging_tests_run_in_single_scan(spark, warehouse, odd_orders):
    tables = {STAGING: odd_orders}
    with warehouse.load() as load:
        rows_read = count_rows_read(
            spark, lambda: store_failures(load, tables, STAGING, STAGING_TESTS)
        )
    assert collect_sorted_tuples(
        warehouse.read(get_failures_table_name(STAGING)), "order_id", "test_name"
    ) == [
        (2, "amount_whole_cents"),
        *[(3, "amount_whole_cents")] * 2,
        *[(3, "ordered_before_loaded")] * 2,
        *[(3, "status_accepted")] * 2,
        (4, "status_accepted"),
    ]
    assert rows_read == odd_orders.count()


def test_customer_dimension_uses_single_shuffle(odd_orders):
    dimension_df = build_customer_dimension(odd_orders)
    plan = dimension_df._jdf.queryExecution().executedPlan().toString()
    customer_metrics = collect_sorted_tuples(
        dimension_df, "customer_id", "order_count", "active_days", "last_order_id"
    )
    assert customer_metrics == [(None, 1, 1, None), (7, 4, 2, 3), (8, 1, 0, 4)]
    assert build_customer_dimension(odd_orders.limit(0)).isEmpty()
    assert plan.count("Exchange") == 1
