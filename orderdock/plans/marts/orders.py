"""Build the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions.money import round_to_cents
from orderdock.functions.status import normalize_status
from orderdock.operators.constraints import require_primary_key
from orderdock.operators.sequence import Sequences, position, lag_value, running_sum
from orderdock.sources.warehouse import Warehouse

ORDER_FACT = "fct_orders"


def build_order_fact(orders: DataFrame) -> DataFrame:
    """Clean orders and add a per-customer order number, previous order time and running total."""
    cleaned_orders = orders.selectExpr(
        "order_id",
        "customer_id",
        f"coalesce(nullif({normalize_status('status')}, ''), 'unknown') AS status",
        f"{round_to_cents('amount')} AS amount",
        "ordered_at",
        "date(ordered_at) AS order_day",
    )
    customer_history = Sequences.of(
        cleaned_orders, ["customer_id"], ["ordered_at", "order_id"]
    )
    return customer_history.measure(
        customer_order_no=position(),
        previous_ordered_at=lag_value("ordered_at"),
        running_amount=running_sum("amount"),
    ).rows


def rebuild_order_fact(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Rebuild the fact table, publishing only if the written order IDs are non-null and unique."""
    with warehouse.load() as load:
        load.replace(ORDER_FACT, build_order_fact(orders))
        require_primary_key(load.read(ORDER_FACT), ["order_id"])
    return load.read(ORDER_FACT)
