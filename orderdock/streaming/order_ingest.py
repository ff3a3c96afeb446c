"""Ingest the order topic into the staging table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.operators.upsert import deduplicate_by_key
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.ingest import (
    INSERT_ONLY,
    ORDER_KEY,
    STAGING,
    to_staging_schema,
)
from orderdock.plans.orders.records import validate_messages
from orderdock.schemas import ORDER_FIELDS, TABLES
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer

REJECTED_MESSAGES = "rejected_messages"

# The IDs of the messages that supplied each order's customer and its other columns.
POSITIONS = "order_message_positions"


class OrderIngest(Consumer):
    """Upserts valid messages as if they arrived in topic order, and dead-letters invalid ones once.

    The lowest message ID sets a new order's customer and the highest sets the other columns,
    regardless of arrival order. Values from a batch load have no message ID and are treated as
    older than any message.
    """

    name = "order-ingest"
    reads = "order_messages"

    def create_tables(self, load: Load) -> None:
        load.create_if_absent(STAGING, TABLES[STAGING], ORDER_KEY)
        positions_schema = "order_id bigint, first_message_id bigint, message_id bigint"
        load.create_if_absent(POSITIONS, positions_schema, ORDER_KEY)
        rejected_schema = (
            "message_id bigint, received_at timestamp, payload string, error string"
        )
        load.create_if_absent(REJECTED_MESSAGES, rejected_schema, ["message_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_messages(stream).selectExpr(
            "is_valid",
            "IF(is_valid, order_id, message_id) AS subject",
            "message_id AS first_message_id",
            "message_id",
            "received_at",
            *ORDER_FIELDS,
            "IF(is_valid, NULL, payload) AS payload",
            "error",
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Deduplicate to one row per order and one per rejected message."""
        dedup_key = ["is_valid", "subject"]
        return deduplicate_by_key(
            batch, dedup_key, ["message_id"], INSERT_ONLY, ["first_message_id"]
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        incoming = batch.where("is_valid").selectExpr(
            *ORDER_FIELDS, "received_at AS loaded_at", "first_message_id", "message_id"
        )
        incoming = to_staging_schema(incoming, load)
        ranges = load.key_ranges([STAGING, POSITIONS], incoming)
        existing = (
            load.read_matching(STAGING, incoming, INSERT_ONLY, ranges)
            .join(
                load.read_matching(POSITIONS, incoming, ranges=ranges),
                ORDER_KEY,
                "left",
            )
            .selectExpr("*", "true AS is_held", "customer_id AS held_customer")
        )
        # Each side has one row per order, so map-side aggregation would only add a needless sort.
        combined = existing.unionByName(incoming, allowMissingColumns=True).repartition(
            *ORDER_KEY
        )
        # Prefer the existing row over a redelivery, because a batch load may have updated it since.
        orders = materialize(
            deduplicate_by_key(
                combined,
                ORDER_KEY,
                ["message_id", "is_held"],
                INSERT_ONLY,
                ["first_message_id"],
            )
        )
        # Only the staging table is worth compacting after a large batch, as reports scan it fully.
        run_concurrently(
            load.spark,
            partial(_upsert_changed, load, orders),
            partial(load.upsert, POSITIONS, orders, defer_fold=True),
            partial(
                load.upsert,
                REJECTED_MESSAGES,
                batch.where("NOT is_valid"),
                defer_fold=True,
            ),
        )


def _upsert_changed(load: Load, orders: DataFrame) -> None:
    """Upsert new and changed orders into the staging table.

    A retained existing row is read in full only if a late message changes its customer.
    """
    columns = load.read(STAGING).columns
    updates = orders.where("is_held IS NULL").select(columns)
    reassigned = orders.where("is_held AND customer_id IS DISTINCT FROM held_customer")
    customer_updates = materialize(reassigned.select(*ORDER_KEY, *INSERT_ONLY))
    if not customer_updates.isEmpty():
        existing = (
            load.read_matching(STAGING, customer_updates).drop(*INSERT_ONLY).distinct()
        )
        updates = updates.unionByName(existing.join(customer_updates, ORDER_KEY))
    load.upsert(STAGING, updates)
