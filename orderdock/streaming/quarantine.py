"""Hourly topic totals with bounded state: windows are finalized and late messages quarantined."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.status import has_status
from orderdock.operators.aggregate import aggregate
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.records import validate_messages
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Load, Warehouse
from orderdock.streaming.consumer import Consumer

CLOSED_HOURS = "closed_topic_hours"
QUARANTINE = "late_messages"

# Messages in hourly windows that are still open. This is the consumer's only per-message state.
OPEN_MESSAGES = "open_hour_messages"

_MESSAGE = ["message_id", "hour_start", "is_valid", "new_order_id"]
_COUNTS = {
    "messages": "count(*)",
    "rejected_messages": "count_if(NOT is_valid)",
    "new_orders": "count(DISTINCT new_order_id)",
}


class LateMessageQuarantine(Consumer):
    """Counts messages in hourly windows, closing each once receive time is ``delay`` past its end.

    New-order messages are assigned to the hour in which the order was placed. Other messages have
    no event time, so their receive time is used. A closed window's counts are final: messages that
    arrive for it later, including redeliveries, go to the quarantine table with their payload. As
    long as batches are ordered by receive time, the result is independent of batch boundaries.
    """

    name = "late-message-quarantine"
    reads = "order_messages"

    def __init__(self, warehouse: Warehouse, delay: timedelta = timedelta(hours=2)):
        super().__init__(warehouse)
        close_after_micros = (timedelta(hours=1) + delay) // timedelta(microseconds=1)
        self._closes_at = f"unix_micros(hour_start) + {close_after_micros}"

    def create_tables(self, load: Load) -> None:
        base_schema = "message_id bigint, hour_start timestamp"
        load.create_if_absent(
            OPEN_MESSAGES, f"{base_schema}, is_valid boolean, new_order_id bigint"
        )
        quarantine_schema = f"{base_schema}, received_at timestamp, payload string"
        load.create_if_absent(QUARANTINE, quarantine_schema, ["message_id"])
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNTS)
        load.create_if_absent(CLOSED_HOURS, f"hour_start timestamp, {counts_schema}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_new_order = f"is_valid AND {has_status('status', ['new'])}"
        event_time = f"IF({is_new_order}, least(ordered_at, received_at), received_at)"
        return validate_messages(stream).selectExpr(
            "message_id",
            "received_at",
            "payload",
            "is_valid",
            f"date_trunc('hour', {event_time}) AS hour_start",
            f"IF({is_new_order}, order_id, NULL) AS new_order_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load a micro-batch, skipping replays by batch ID since closed windows keep no messages."""
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(), self.warehouse.load() as load:
            if load.state(CLOSED_HOURS).get("last_batch") != [query_id, batch_id]:
                self.apply(load, materialize(batch, self.warehouse.spark))
                load.record(CLOSED_HOURS, last_batch=[query_id, batch_id])

    def apply(self, load: Load, batch: DataFrame) -> None:
        (max_received_micros,) = batch.selectExpr(
            "max(unix_micros(received_at))"
        ).first()
        if max_received_micros is None:
            return
        prev_watermark = load.state(CLOSED_HOURS).get("clock_micros", -(2**63))
        watermark = max(max_received_micros, prev_watermark)

        is_late = f"{self._closes_at} <= greatest(unix_micros(received_at), {prev_watermark}L)"
        on_time = batch.where(f"NOT ({is_late})").selectExpr(*_MESSAGE)
        messages = load.read(OPEN_MESSAGES).union(on_time).distinct()
        is_closed = f"{self._closes_at} <= {watermark}"
        run_concurrently(
            load.spark,
            partial(load.upsert, QUARANTINE, batch.where(is_late).distinct()),
            partial(
                load.append, CLOSED_HOURS, _aggregate_by_hour(messages.where(is_closed))
            ),
            partial(load.replace, OPEN_MESSAGES, messages.where(f"NOT ({is_closed})")),
        )
        load.record(CLOSED_HOURS, clock_micros=watermark)

    def report(self) -> DataFrame:
        """Return each hour's counts, whether they are final, and the number of late messages."""
        snapshot = self.warehouse.snapshot()
        late_counts = aggregate(
            snapshot.read(QUARANTINE), ["hour_start"], late_messages="count(*)"
        )
        hourly_counts = snapshot.read(CLOSED_HOURS).union(
            _aggregate_by_hour(snapshot.read(OPEN_MESSAGES))
        )
        watermark = snapshot.state(CLOSED_HOURS).get("clock_micros", 0)
        return (
            hourly_counts.join(late_counts, "hour_start", "full")
            .fillna(0)
            .selectExpr("*", f"{self._closes_at} <= {watermark} AS is_closed")
        )


def _aggregate_by_hour(messages: DataFrame) -> DataFrame:
    return aggregate(messages, ["hour_start"], **_COUNTS)
