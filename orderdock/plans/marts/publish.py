"""Build the marts and run data quality tests on the ingested warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.constraints import require_primary_key
from orderdock.operators.skew import skew_safe_join
from orderdock.parallel import run_concurrently
from orderdock.plans.marts.customers import CUSTOMER_DIMENSION, build_customer_dimension
from orderdock.plans.marts.orders import ORDER_FACT, build_order_fact
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING, read_staged_orders
from orderdock.plans.quality.data_tests import (
    DATA_TESTS,
    get_failures_table_name,
    store_failures,
)
from orderdock.sources.scratch import scratch_scope
from orderdock.sources.warehouse import Snapshot, Warehouse

STAGING_TESTS = [test for test in DATA_TESTS if test.table == STAGING]


def build_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the order fact, customer dimension and test failure tables; return failure counts.

    All three are built from the same staging snapshot and published atomically, provided that the
    order IDs are non-null and unique. Orders that fail a data test are still included in the fact
    and dimension tables.
    """
    with scratch_scope(), warehouse.load() as load:
        orders = read_staged_orders(load)
        failure_summary, *_ = run_concurrently(
            load.spark,
            partial(store_failures, load, {STAGING: orders}, STAGING, STAGING_TESTS),
            lambda: load.replace(ORDER_FACT, build_order_fact(orders)),
            partial(
                load.replace,
                CUSTOMER_DIMENSION,
                build_customer_dimension(orders),
                ["customer_id"],
            ),
        )
        require_primary_key(load.read(ORDER_FACT), ORDER_KEY)
    return failure_summary


def build_order_overview(snapshot: Snapshot) -> DataFrame:
    """Join each order in the fact table to its customer's totals and its failed data tests."""
    customers = snapshot.read(CUSTOMER_DIMENSION).selectExpr(
        "customer_id",
        "order_count AS customer_orders",
        "net_amount AS customer_net_amount",
        "last_order_id AS customer_last_order_id",
    )
    failed_test_exprs = ", ".join(
        f"IF(bool_or(test_name = '{test.name}'), '{test.name}', NULL)"
        for test in STAGING_TESTS
    )
    failures = aggregate(
        snapshot.read(get_failures_table_name(STAGING)),
        ORDER_KEY,
        failed_tests=f"concat_ws(',', {failed_test_exprs})",
    )
    fact = snapshot.read(ORDER_FACT).drop("ordered_at", "previous_ordered_at")
    return (
        skew_safe_join(fact, customers, ["customer_id"])
        .join(failures, ORDER_KEY, "left")
        .select(*fact.columns, *customers.columns[1:], "failed_tests")
    )
