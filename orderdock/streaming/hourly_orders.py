"""Streaming aggregation of order totals by the hour in which orders were placed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.days import micros_between
from orderdock.functions.money import negate
from orderdock.operators.aggregate import aggregate
from orderdock.operators.upsert import with_stored_row
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.records import validate_messages
from orderdock.schemas import AMOUNT
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer

HOURLY_ORDERS = "hourly_orders"

# Each order's contribution to the totals, from the message with its lowest ID so far.
COUNTED_ORDERS = "hourly_counted_orders"

LATE_AFTER_SECONDS = 3600


class HourlyOrders(Consumer):
    """Counts each order once, using its valid message with the lowest ID.

    If a lower message ID arrives later, the order's previous contribution is retracted.
    """

    name = "hourly-orders"
    reads = "order_messages"

    def create_tables(self, load: Load) -> None:
        counted_schema = f"order_id bigint, message_id bigint, hour_start timestamp, amount {AMOUNT}, late int"
        load.create_if_absent(COUNTED_ORDERS, counted_schema, ["order_id"])
        totals_schema = f"hour_start timestamp, order_count bigint, amount {AMOUNT}, late_orders bigint"
        load.create_if_absent(HOURLY_ORDERS, totals_schema, ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = micros_between("ordered_at", "received_at")
        is_late = f"{delay_micros} > {LATE_AFTER_SECONDS * 1_000_000}"
        return (
            validate_messages(stream)
            .where("is_valid")
            .selectExpr(
                "order_id",
                "message_id",
                "date_trunc('hour', ordered_at) AS hour_start",
                "amount",
                f"int({is_late}) AS late",
            )
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        first_message = "min(struct(message_id, hour_start, amount, late))"
        return aggregate(batch, ["order_id"], lowest=first_message).select(
            "order_id", "lowest.*"
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        joined = with_stored_row(
            batch, load.read_matching(COUNTED_ORDERS, batch), ["order_id"]
        )
        updates = materialize(
            joined.where("stored IS NULL OR message_id < stored.message_id")
        )
        retraction = f"stored.hour_start, -1, {negate('stored.amount')}, -stored.late"
        deltas = updates.selectExpr(
            f"stack(2, hour_start, 1, amount, late, {retraction}) "
            "AS (hour_start, order_count, amount, late_orders)"
        ).where("hour_start IS NOT NULL")
        run_concurrently(
            load.spark,
            partial(load.upsert, COUNTED_ORDERS, updates),
            partial(load.add, HOURLY_ORDERS, deltas),
        )

    def totals(self) -> DataFrame:
        """Return the totals for hours with at least one order."""
        return self.warehouse.read(HOURLY_ORDERS).where("order_count > 0")
