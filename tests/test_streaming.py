"""Tests for streaming consumers: crash recovery, redelivery and out-of-order batches."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderdock import Warehouse, read_table
from orderdock.operators.key_ranges import near_keys
from orderdock.plans.changes.mirror import MIRROR, init_mirror
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING
from orderdock.registry import read_spec_sql
from orderdock.schemas import TABLES
from orderdock.streaming.change_mirror import ChangeMirror
from orderdock.streaming.events import EVENTS, REJECTED_EVENTS, EventSink
from orderdock.streaming.hourly_orders import HourlyOrders
from orderdock.streaming.landed_pages import RUN_STATES, LandedPages
from orderdock.streaming.order_ingest import POSITIONS, REJECTED_MESSAGES, OrderIngest
from orderdock.streaming.product_demand import ProductDemand
from orderdock.streaming.quarantine import (
    CLOSED_HOURS,
    OPEN_MESSAGES,
    QUARANTINE,
    LateMessageQuarantine,
)
from orderdock.streaming.queries import stream_cdc_apply
from orderdock.streaming.reject_rate import REJECT_RATES, RejectRate
from orderdock.streaming.replay import read_file_stream
from orderdock.streaming.unpaid_orders import UnpaidOrders
from tests.awkward import make_record_json
from tests.brute_force import orders as slow_orders
from tests.brute_force import streams as slow
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_tuples,
)

NOON = at("2026-03-02T12:00")


@pytest.fixture
def data(datasets):
    return datasets("awkward")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new file and runs a consumer on all available input."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def write_and_consume(consumer, table, rows):
        pq.write_table(
            create_arrow_table(table, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        stream_df = read_file_stream(spark, str(input_dir), TABLES[table])
        consumer.start(
            stream_df, state_partitions=2, availableNow=True
        ).awaitTermination()

    return write_and_consume


@pytest.fixture
def crash_and_restart(spark, warehouse, deliver):
    """Return a helper that crashes a consumer between publishing a batch and checkpointing it.

    The crash follows the first half of the rows. A new consumer, sharing only the persisted
    files, then replays that half and processes the rest.
    """

    def run_with_restart(consumer_cls, table, rows):
        class CrashingConsumer(consumer_cls):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            deliver(CrashingConsumer(warehouse), table, rows[: len(rows) // 2])
        consumer = consumer_cls(Warehouse(spark, warehouse.path("")))
        deliver(consumer, table, rows[len(rows) // 2 :])
        return consumer

    return run_with_restart


def make_message(message_id, offset_minutes, status="new", order_id=1, **fields):
    fields = {"ordered_at": json.dumps(NOON.isoformat()), **fields}
    payload = make_record_json(
        order_id=str(order_id), status=json.dumps(status), **fields
    )
    return (message_id, None, NOON + timedelta(minutes=offset_minutes), payload)


def test_order_ingest_recovers_from_crash(spark, data, warehouse, crash_and_restart):
    warehouse.rebuild(STAGING, read_table(spark, data.path, STAGING), ORDER_KEY)
    crash_and_restart(OrderIngest, "order_messages", data["order_messages"])
    assert_same_rows(warehouse.read(STAGING), slow.stream_order_ingest(data))
    rejected_df = warehouse.read(REJECTED_MESSAGES).where("error != ''").drop("error")
    assert_same_rows(
        rejected_df, [m for m in slow_orders.messages(data) if not m["is_valid"]]
    )


def test_change_mirror_recovers_from_crash(spark, data, warehouse, crash_and_restart):
    init_mirror(warehouse, read_table(spark, data.path, STAGING))
    newest_first = sorted(data["order_changes"], key=lambda change: -change["lsn"])
    crash_and_restart(ChangeMirror, "order_changes", newest_first)
    assert_same_rows(
        warehouse.read(MIRROR), data.sql(read_spec_sql(stream_cdc_apply)).to_pylist()
    )


def test_landed_pages_recovers_from_crash(data, warehouse, crash_and_restart):
    latest_attempts_first = sorted(
        data["order_pages"], key=lambda page: -page["attempt_no"]
    )
    crash_and_restart(LandedPages, "order_pages", latest_attempts_first)
    assert_same_rows(warehouse.read(RUN_STATES), slow.stream_landed_pages(data))


def test_event_sink_recovers_from_crash(data, warehouse, crash_and_restart):
    crash_and_restart(EventSink, "events", data["events"])
    events_df = warehouse.read(EVENTS)
    rejected_df = warehouse.read(REJECTED_EVENTS)
    assert_same_rows(events_df, slow.stream_events_to_warehouse(data))
    distinct_event_count = len(set(map(repr, data["events"])))
    assert (
        events_df.count() + rejected_df.where("error != ''").count()
        == distinct_event_count
    )
    assert all("/event_day=" in file for file in events_df.inputFiles())


def test_hourly_orders_recovers_from_crash(data, crash_and_restart):
    consumer = crash_and_restart(HourlyOrders, "order_messages", data["order_messages"])
    assert_same_rows(consumer.totals(), slow.stream_hourly_orders(data))


def test_reject_rate_recovers_from_crash(data, warehouse, crash_and_restart):
    crash_and_restart(RejectRate, "order_messages", data["order_messages"])
    assert_same_rows(warehouse.read(REJECT_RATES), slow.stream_reject_rate(data))


def test_unpaid_orders_recovers_from_crash(data, crash_and_restart):
    sorted_messages = sorted(data["order_messages"], key=lambda m: m["message_id"])
    consumer = crash_and_restart(UnpaidOrders, "order_messages", sorted_messages)
    assert_same_rows(consumer.alerts(), slow.stream_unpaid_orders(data))


def test_product_demand_recovers_from_crash(spark, data, crash_and_restart):
    consumer = crash_and_restart(
        ProductDemand, "order_messages", data["order_messages"]
    )
    products_df = read_table(spark, data.path, "products")
    assert_same_rows(consumer.demand(products_df), slow.stream_product_demand(data))


def test_quarantine_recovers_from_crash_and_retains_only_open_hours(
    data, warehouse, crash_and_restart
):
    sorted_messages = sorted(data["order_messages"], key=lambda m: m["message_id"])
    consumer = crash_and_restart(
        LateMessageQuarantine, "order_messages", sorted_messages
    )
    assert_same_rows(consumer.report(), slow.stream_late_message_quarantine(data))
    assert (
        len(set(collect_sorted_tuples(warehouse.read(OPEN_MESSAGES), "hour_start")))
        <= 3
    )


def test_redelivery_does_not_overwrite_batch_load(warehouse, deliver):
    deliver(OrderIngest(warehouse), "order_messages", [make_message(1, 0, "paid")])
    with warehouse.load() as load:
        load.upsert(STAGING, load.read(STAGING).replace("paid", "cancelled"))
    deliver(OrderIngest(warehouse), "order_messages", [make_message(1, 0, "paid")])
    assert collect_sorted_tuples(warehouse.read(STAGING), "status") == [("cancelled",)]


def test_late_message_does_not_change_closed_hour(warehouse, deliver):
    consumer = LateMessageQuarantine(warehouse, delay=timedelta(minutes=30))
    deliver(
        consumer,
        "order_messages",
        [make_message(1, 0), make_message(3, 89, order_id=3), make_message(4, 90)],
    )
    late_message = make_message(2, 5, order_id=2)
    deliver(consumer, "order_messages", [late_message])
    assert collect_sorted_tuples(consumer.report()) == [(NOON, 2, 0, 2, 2, True)]
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "message_id", "payload")[
        0
    ] == (2, late_message[3])


def test_late_message_redelivered_in_new_batch_is_quarantined(warehouse, deliver):
    consumer = LateMessageQuarantine(warehouse)
    batch = [make_message(1, 0), make_message(2, 300, "paid")]
    deliver(consumer, "order_messages", batch)
    assert warehouse.read(QUARANTINE).isEmpty()
    deliver(consumer, "order_messages", batch)
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "message_id") == [(1,)]
    stream_id, batch_id = warehouse.snapshot().state(CLOSED_HOURS)["last_batch"]
    assert stream_id and batch_id == 1


def test_alert_fires_after_deadline_and_is_retracted_by_on_time_payment(
    warehouse, deliver
):
    consumer = UnpaidOrders(warehouse)
    deliver(
        consumer,
        "order_messages",
        [make_message(1, 0), make_message(4, 60, order_id=2)],
    )
    assert collect_sorted_tuples(consumer.alerts()) == []
    deliver(consumer, "order_messages", [make_message(5, 61, amount="-1")])
    assert collect_sorted_tuples(consumer.alerts()) == [
        (1, NOON, NOON + timedelta(hours=1), None)
    ]
    deliver(consumer, "order_messages", [make_message(3, 60, "paid")])
    assert collect_sorted_tuples(consumer.alerts()) == []


def test_max_delay_bounds_reject_rate_state(spark, warehouse, deliver):
    original_conf = spark.conf.getAll
    consumer = RejectRate(warehouse, max_delay="1 hour")
    deliver(consumer, "order_messages", [make_message(1, 0), make_message(3, 600)])
    deliver(
        consumer,
        "order_messages",
        [make_message(2, 0), make_message(3, 600), make_message(4, 600)],
    )
    assert (
        collect_sorted_tuples(warehouse.read(REJECT_RATES), "valid_rows")
        == [(1,)] * 4 + [(2,)] * 4
    )
    assert spark.conf.getAll == original_conf


def test_order_ingest_writes_only_changed_orders(spark, warehouse, deliver):
    consumer = OrderIngest(warehouse)
    first_batch = [
        make_message(10 + n, 0, "paid", n, customer_id="7") for n in (1, 2, 3)
    ]
    deliver(consumer, "order_messages", first_batch)
    second_batch = [
        make_message(1, 1, "new", 1, customer_id="7"),
        make_message(2, 1, "new", 2, customer_id="8"),
        make_message(23, 1, "shipped", 3, customer_id="8"),
    ]
    deliver(consumer, "order_messages", second_batch)
    orders = collect_sorted_tuples(
        warehouse.read(STAGING), "order_id", "customer_id", "status"
    )
    assert orders == [(1, 7, "paid"), (2, 8, "paid"), (3, 7, "shipped")]
    written_df = spark.read.parquet(warehouse.snapshot().folders(STAGING)[-1])
    assert collect_sorted_tuples(written_df, "order_id") == [(2,), (3,)]


def test_order_ingest_computes_key_ranges_once_per_batch_and_rewrites_only_staging(
    spark, warehouse, deliver, as_if_huge
):
    """The existing null and duplicate IDs and the invalid payloads are synthetic test data."""
    existing_rows = [(n, 9, None, None, NOON, NOON) for n in (None, 2, 2, 3, 3)]
    warehouse.rebuild(STAGING, create_df(spark, STAGING, existing_rows), ORDER_KEY)
    no_payload = (40, None, NOON, None)
    malformed = (41, None, NOON, "{")
    batches = [
        [make_message(10, 0, "paid", customer_id="7"), no_payload],
        [
            make_message(1, 0, customer_id="6"),
            make_message(30, 0, "shipped"),
            no_payload,
            malformed,
        ],
        [
            make_message(5, 0, customer_id="5"),
            make_message(20, 0, "on_hold"),
            make_message(21, 0, "paid", 2),
        ],
    ]
    with patch(
        "orderdock.sources.warehouse.near_keys", wraps=near_keys
    ) as near_keys_spy:
        for batch in batches:
            deliver(OrderIngest(warehouse), "order_messages", batch)

    orders = collect_sorted_tuples(
        warehouse.read(STAGING), "order_id", "customer_id", "status"
    )
    assert orders == [
        (None, 9, None),
        (1, 6, "shipped"),
        (2, 9, "paid"),
        *[(3, 9, None)] * 2,
    ]
    rejected_rows = collect_sorted_tuples(
        warehouse.read(REJECTED_MESSAGES), "message_id", "payload"
    )
    assert rejected_rows == [(40, None), (41, "{")]
    assert near_keys_spy.call_count == len(batches)
    for table in (POSITIONS, REJECTED_MESSAGES):
        assert len(warehouse.snapshot().folders(table)) == len(batches)
