"""Overdue payment alerts for 'new' orders that are not 'paid' or 'cancelled' within an hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.status import has_status
from orderdock.operators.aggregate import aggregate
from orderdock.operators.upsert import upsert_rows
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.records import validate_messages
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer

ALERTS = "unpaid_order_alerts"

# Unsettled orders that are not yet overdue.
AWAITING_PAYMENT = "orders_awaiting_payment"

_KEY = ["order_id"]
_PAYMENT_TIMES_SCHEMA = (
    "order_id bigint, announced_at timestamp, due_at timestamp, settled_at timestamp"
)
_NOT_SETTLED_IN_TIME = (
    "due_at IS NOT NULL AND (settled_at IS NULL OR settled_at > due_at)"
)


class UnpaidOrders(Consumer):
    """Raises an alert once the watermark (the latest ``received_at`` seen) passes the due time.

    An alert is retracted if an on-time payment arrives out of order.
    """

    name = "unpaid-orders"
    reads = "order_messages"

    def create_tables(self, load: Load) -> None:
        load.create_if_absent(AWAITING_PAYMENT, _PAYMENT_TIMES_SCHEMA)
        load.create_if_absent(
            ALERTS, f"{_PAYMENT_TIMES_SCHEMA}, is_raised boolean", _KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate by order. Invalid messages get a null key and only advance the watermark."""
        is_settled = has_status("status", ["paid", "cancelled"])
        payment_times = aggregate(
            validate_messages(stream),
            ["IF(is_valid, order_id, NULL) AS order_id"],
            announced_at=f"min(IF({has_status('status', ['new'])}, received_at, NULL))",
            settled_at=f"min(IF({is_settled}, received_at, NULL))",
            last_received="max(unix_micros(received_at))",
        )
        return payment_times.selectExpr("*", "announced_at + INTERVAL 1 HOUR AS due_at")

    def apply(self, load: Load, batch: DataFrame) -> None:
        max_received_micros = batch.selectExpr("max(last_received)").first()[0]
        if max_received_micros is None:
            return
        watermark = max(
            max_received_micros,
            load.state(ALERTS).get("clock_micros", max_received_micros),
        )
        is_overdue = f"{_NOT_SETTLED_IN_TIME} AND unix_micros(due_at) < {watermark}"

        orders = upsert_rows(
            load.read(AWAITING_PAYMENT), batch.where("order_id IS NOT NULL"), _KEY
        )
        raised = orders.where(is_overdue).selectExpr("*", "true AS is_raised")
        settled = batch.where("settled_at <= due_at")
        retracted = load.read_matching(ALERTS, settled).selectExpr(
            *orders.columns, "false"
        )
        pending = orders.where(f"{_NOT_SETTLED_IN_TIME} AND NOT ({is_overdue})")
        run_concurrently(
            load.spark,
            partial(load.upsert, ALERTS, raised.union(retracted)),
            partial(load.replace, AWAITING_PAYMENT, pending),
        )
        load.record(ALERTS, clock_micros=watermark)

    def alerts(self) -> DataFrame:
        """Return the active alerts."""
        return self.warehouse.read(ALERTS).where("is_raised").drop("is_raised")
