"""Ingest storefront events into an append-only table with exactly-once semantics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions import json
from orderdock.operators.constraints import failed_rule_names
from orderdock.parallel import run_concurrently
from orderdock.schemas import TABLES
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer

EVENTS = "events"
REJECTED_EVENTS = "rejected_events"

_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]

_RULES = {
    "ts: null": "ts IS NULL",
    "user_id: null": "user_id IS NULL",
    "event_type: null": "event_type IS NULL",
    "props: not an object": f"props IS NOT NULL AND NOT {json.is_object('parsed_props')}",
}


class EventSink(Consumer):
    """Appends each distinct valid event once, however late, and dead-letters invalid events.

    Each batch is deduplicated against the target table's partitions for the days in that batch,
    which avoids unbounded streaming state.
    """

    name = "events"
    reads = "events"

    def create_tables(self, load: Load) -> None:
        schema = TABLES[EVENTS]
        load.create_if_absent(
            EVENTS, f"{schema}, event_day date", partition_by=["event_day"]
        )
        load.create_if_absent(REJECTED_EVENTS, f"{schema}, error string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_errors(stream)

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def apply(self, load: Load, batch: DataFrame) -> None:
        valid = batch.where("error = ''")
        invalid = batch.where("error != ''")
        batch_days = valid.selectExpr("collect_set(event_day)").scalar()
        existing_events = load.read(EVENTS).where(
            F.array_contains(batch_days, F.col("event_day"))
        )
        run_concurrently(
            load.spark,
            partial(load.append, EVENTS, _filter_new_rows(valid, existing_events)),
            partial(
                load.append,
                REJECTED_EVENTS,
                _filter_new_rows(invalid, load.read(REJECTED_EVENTS)),
            ),
        )


def get_distinct_valid_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated valid events, matching what ``EventSink`` would write."""
    return _with_errors(events).where("error = ''").drop("error").distinct()


def _with_errors(events: DataFrame) -> DataFrame:
    return json.with_parsed_json(events, "props", "parsed_props").selectExpr(
        *_COLUMNS,
        "date(ts) AS event_day",
        f"array_join({failed_rule_names(_RULES)}, '; ') AS error",
    )


def _filter_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows not in ``existing``. The comparison is null-safe and NaN equals NaN.

    The semi join lets Spark broadcast a small batch rather than shuffle the existing rows.
    """
    condition = F.expr(" AND ".join(f"{c} <=> landed_{c}" for c in _COLUMNS))
    renamed = existing.selectExpr(*(f"{c} AS landed_{c}" for c in _COLUMNS))
    return incoming.join(
        renamed.join(incoming, condition, "left_semi"), condition, "left_anti"
    )
