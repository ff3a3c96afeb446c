"""Apply the change data capture (CDC) stream to a mirror of the source order table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.operators.upsert import with_stored_row
from orderdock.plans.changes import mirror
from orderdock.plans.changes.mirror import MIRROR
from orderdock.plans.orders.ingest import STAGING, read_staged_orders
from orderdock.schemas import AMOUNT
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer


class ChangeMirror(Consumer):
    """Keeps the change with the highest LSN per order, so late changes never overwrite newer ones.

    A new mirror is initialized from the staging table, if it exists. Update a mirror either with
    this consumer or with ``mirror.apply_changes``, which expects changes in order, but not both.
    """

    name = "change-mirror"
    reads = "order_changes"

    def create_tables(self, load: Load) -> None:
        if MIRROR not in load and STAGING in load:
            load.replace(
                MIRROR,
                mirror.snapshot_to_mirror_rows(read_staged_orders(load)),
                ["order_id"],
            )
        schema = (
            f"order_id bigint, customer_id bigint, status string, amount {AMOUNT}, "
            "ordered_at timestamp, last_lsn bigint, is_deleted boolean"
        )
        load.create_if_absent(MIRROR, schema, ["order_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mirror.changes_to_mirror_rows(stream)

    def condense(self, batch: DataFrame) -> DataFrame:
        return mirror.get_latest_per_order(batch)

    def apply(self, load: Load, batch: DataFrame) -> None:
        joined = with_stored_row(batch, load.read_matching(MIRROR, batch), ["order_id"])
        load.upsert(
            MIRROR,
            joined.where("stored.last_lsn IS NULL OR last_lsn > stored.last_lsn"),
        )
