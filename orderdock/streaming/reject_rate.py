"""Sliding-window reject rate for the order topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.validation import RejectThreshold
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.records import validate_messages
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load, Warehouse
from orderdock.streaming.consumer import Consumer

REJECT_RATES = "reject_rates"

# Messages already included in the rates, used to deduplicate across batches.
COUNTED_MESSAGES = "reject_rate_messages"

_COUNTS = ["valid_rows", "rejected_rows"]


class RejectRate(Consumer):
    """Counts distinct messages per sliding window and checks each against the reject threshold.

    By default, late messages are always accepted and message ids are stored indefinitely. With a
    ``max_delay`` such as "2 days", older ids are evicted and messages that late are dropped.
    """

    name = "reject-rate"
    reads = "order_messages"

    def __init__(
        self,
        warehouse: Warehouse,
        gate: RejectThreshold = RejectThreshold(),
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
        max_delay: str | None = None,
    ):
        super().__init__(warehouse)
        self._gate = gate
        self._length = window_duration
        self._slide = slide_duration
        self._max_delay = max_delay

    def create_tables(self, load: Load) -> None:
        rates_schema = (
            "window_start timestamp, valid_rows bigint, rejected_rows bigint, reject_rate double, "
            "gate_tripped boolean"
        )
        load.create_if_absent(REJECT_RATES, rates_schema)
        counted_schema = "message_id bigint, received_at timestamp"
        load.create_if_absent(COUNTED_MESSAGES, counted_schema, ["message_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_messages(stream).select("message_id", "received_at", "is_valid")

    def condense(self, prepared: DataFrame) -> DataFrame:
        return prepared.distinct()

    def apply(self, load: Load, batch: DataFrame) -> None:
        counted = load.read_matching(COUNTED_MESSAGES, batch)
        on_time = batch.where(
            self._is_recent(load.state(COUNTED_MESSAGES).get("clock_micros"))
        )
        new_messages = materialize(on_time.join(counted, "message_id", "left_anti"))
        run_concurrently(
            load.spark,
            partial(self._add_to_rates, load, new_messages),
            partial(self._remember, load, new_messages),
        )

    def _add_to_rates(self, load: Load, new_messages: DataFrame) -> None:
        """Merge in the new counts. The table has only one row per window, so it is overwritten."""
        new_counts = aggregate(
            new_messages,
            [f"window(received_at, '{self._length}', '{self._slide}') AS window"],
            valid_rows="count_if(is_valid)",
            rejected_rows="count_if(NOT is_valid)",
        ).selectExpr("window.start AS window_start", *_COUNTS)
        all_counts = new_counts.union(
            load.read(REJECT_RATES).select(*new_counts.columns)
        )
        rates = aggregate(
            all_counts, ["window_start"], **{c: f"sum({c})" for c in _COUNTS}
        ).selectExpr(
            "*",
            "rejected_rows / (valid_rows + rejected_rows) AS reject_rate",
            f"{self._gate.trips(*_COUNTS)} AS gate_tripped",
        )
        load.replace(REJECT_RATES, rates)

    def _remember(self, load: Load, new_messages: DataFrame) -> None:
        if not self._max_delay:
            load.upsert(COUNTED_MESSAGES, new_messages)
            return
        messages = load.read(COUNTED_MESSAGES).union(new_messages.drop("is_valid"))
        (max_received_micros,) = messages.selectExpr(
            "max(unix_micros(received_at))"
        ).first()
        load.replace(
            COUNTED_MESSAGES,
            messages.where(self._is_recent(max_received_micros)),
            ["message_id"],
        )
        load.record(COUNTED_MESSAGES, clock_micros=max_received_micros)

    def _is_recent(self, max_received_micros: int | None) -> str:
        if max_received_micros is None or not self._max_delay:
            return "true"
        return f"received_at > timestamp_micros({max_received_micros}) - INTERVAL '{self._max_delay}'"
