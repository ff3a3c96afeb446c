"""Full rebuild and incremental refresh of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions.status import normalize_status, net_amount
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import filter_matching_keys
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Warehouse

CUSTOMER_DIMENSION = "dim_customers"

_KEY = ["customer_id"]


def build_customer_dimension(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer. Only ``net_amount`` excludes cancelled and refunded orders."""
    last_order = (
        f"max(struct(ordered_at, order_id, {normalize_status('status')} AS status))"
    )
    return aggregate(
        orders,
        _KEY,
        order_count="count(*)",
        net_amount=f"sum({net_amount('status', 'amount')})",
        first_ordered_at="min(ordered_at)",
        last_ordered_at=f"{last_order}.ordered_at",
        # The date range bounds the set size; count(DISTINCT) would shuffle a row per customer-day.
        active_days="bigint(size(collect_set(date(ordered_at))))",
        last_order_id=f"{last_order}.order_id",
        last_status=f"{last_order}.status",
    )


def rebuild_customers(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Rebuild the customer dimension table from all orders."""
    return warehouse.rebuild(CUSTOMER_DIMENSION, build_customer_dimension(orders), _KEY)


def refresh_customers(
    warehouse: Warehouse, orders: DataFrame, loaded_orders: DataFrame
) -> DataFrame:
    """Recompute and upsert the customers who own ``loaded_orders`` in the published ``orders``.

    A load never reassigns an order to another customer, so no other customers are affected. Returns
    the recomputed rows, with ``is_new`` set for customers not previously in the dimension.
    """
    loaded_ids = materialize(loaded_orders.select("order_id").distinct())
    customer_ids = materialize(
        filter_matching_keys(orders, loaded_ids, ["order_id"]).select(*_KEY).distinct()
    )
    refreshed = materialize(
        build_customer_dimension(
            skew_safe_join(orders, customer_ids, _KEY, "left_semi")
        )
    )
    with warehouse.load() as load:
        existing = load.read_matching(CUSTOMER_DIMENSION, customer_ids)
        load.upsert(CUSTOMER_DIMENSION, refreshed)
    flagged = refreshed.join(
        existing.selectExpr(*_KEY, "false AS is_new"), _KEY, "left"
    )
    return flagged.fillna(True, ["is_new"])
