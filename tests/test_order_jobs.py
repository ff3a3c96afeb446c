"""Tests for the order jobs' operational behaviour: dead letters, failures, reruns and restarts."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderdock import read_table
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders import recovery, reports
from orderdock.plans.orders.backfill import PROGRESS, Backfill
from orderdock.plans.orders.ingest import (
    DEAD_LETTERS,
    ORDER_KEY,
    STAGING,
    ingest_day,
    stage_orders,
)
from orderdock.plans.orders.queries import ingest_orders, scan_orders
from orderdock.plans.orders.scan import OrderScan
from orderdock.sources.dead_letters import read_dead_letters
from orderdock.sources.warehouse import Load
from tests.awkward import (
    OVERSIZED_MEMBERS,
    make_response,
    make_page_body,
    make_record_json,
)
from tests.brute_force import orders as slow
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    collect_dicts,
    create_df,
    count_rows_read,
    collect_sorted_tuples,
)

RUN_DAY = "2026-03-20"
PLACED = at("2026-03-02T10:00")
EARLIER = at("2026-01-01T00:00")
LOADED = at("2026-03-21T00:00")


def make_run_response(shop_id, valid_count, rejected_count):
    records = [
        make_record_json(order_id=str(shop_id * 1000 + n)) for n in range(valid_count)
    ]
    records += [make_record_json(amount="-1", note='"kept"')] * rejected_count
    return make_response(make_page_body(records), shop_id=shop_id)


def load_dead_letters(warehouse):
    return read_dead_letters(warehouse.spark, warehouse.path(DEAD_LETTERS))


@pytest.fixture
def awkward_data(spark, datasets, warehouse):
    data = datasets("awkward")
    warehouse.rebuild(STAGING, read_table(spark, data.path, STAGING), ORDER_KEY)
    return data


def test_upsert_keeps_first_customer_id_and_latest_values(spark, warehouse):
    existing_rows = [(n, 9, "new", Decimal(1), PLACED, EARLIER) for n in (1, 3, 4)]
    warehouse.rebuild(STAGING, create_df(spark, STAGING, existing_rows), ORDER_KEY)
    records = [
        make_record_json(order_id="1", customer_id="8", amount="12"),
        make_record_json(order_id="2", customer_id="5", status='"new"', amount="3"),
        make_record_json(
            order_id="2", customer_id="6", amount="4", ordered_at='"2026-01-01"'
        ),
        make_record_json(order_id="4", customer_id="9", status='"new"', amount="1"),
    ]
    scan = ingest_day(
        warehouse,
        create_df(spark, "order_pages", [make_response(make_page_body(records))]),
        RUN_DAY,
    )
    assert collect_sorted_tuples(warehouse.read(STAGING)) == [
        (1, 9, "paid", 12, PLACED, LOADED),
        (2, 5, "paid", 4, EARLIER, LOADED),
        (3, 9, "new", 1, PLACED, EARLIER),
        (4, 9, "new", 1, PLACED, LOADED),
    ]
    assert collect_sorted_tuples(scan.runs, "outcome", "loaded_rows") == [("loaded", 4)]


def test_reject_threshold_applies_per_run_and_rerun_appends_dead_letters(
    spark, warehouse
):
    responses_df = create_df(
        spark,
        "order_pages",
        [
            make_run_response(1, 99, 1),
            make_run_response(2, 98, 1),
            make_run_response(3, 0, 5),
        ],
    )
    scan = ingest_day(warehouse, responses_df, RUN_DAY)
    assert collect_sorted_tuples(scan.runs, "shop_id", "outcome") == [
        (1, "loaded"),
        (2, "gate_failed"),
        (3, "loaded"),
    ]
    staged_rows = collect_sorted_tuples(warehouse.read(STAGING))
    files = set(load_dead_letters(warehouse).inputFiles())
    assert [row[0] for row in staged_rows] == list(range(1000, 1099))

    scan = ingest_day(
        warehouse,
        responses_df,
        RUN_DAY,
        gate=RejectThreshold(fail_if_all_rejected=True),
    )
    assert collect_sorted_tuples(scan.runs.where("outcome = 'loaded'"), "shop_id") == [
        (1,)
    ]
    assert collect_sorted_tuples(warehouse.read(STAGING)) == staged_rows
    assert files < set(load_dead_letters(warehouse).inputFiles())
    dead_letter = {
        "row": json.loads(make_record_json(amount="-1", note='"kept"')),
        "error": "amount: negative",
    }
    assert [
        json.loads(row["line_text"])
        for row in collect_dicts(load_dead_letters(warehouse))
    ] == [dead_letter] * 14


def test_dead_letters_persist_when_publish_fails(spark, warehouse, monkeypatch):
    def fail_publish(load):
        raise OSError("disk full")

    monkeypatch.setattr(Load, "publish", fail_publish)
    with pytest.raises(OSError):
        ingest_day(
            warehouse,
            create_df(spark, "order_pages", [make_run_response(1, 99, 1)]),
            RUN_DAY,
        )
    assert STAGING not in warehouse.snapshot()
    assert collect_sorted_tuples(load_dead_letters(warehouse), "run_day") == [
        (date(2026, 3, 20),)
    ]


@pytest.mark.parametrize("day", [None, "2026-02-30"])
def test_invalid_day_raises_before_reading_input(spark, day):
    with pytest.raises(ValueError):
        ingest_orders(spark, "no such folder", day)


def test_interrupted_backfill_resumes_after_last_published_step(
    spark, warehouse, awkward_data
):
    resume_day = date(2026, 3, 15)
    responses_df = read_table(spark, awkward_data.path, "order_pages")
    backfill = Backfill(warehouse, responses_df, step_starts=[resume_day])
    steps = backfill.steps()
    next(steps)[1].publish()
    next(steps)
    assert len(list(Path(warehouse.path(STAGING)).iterdir())) == 3
    first_step_records = [
        r for r in slow.submitted(awkward_data) if r["run_day"] < resume_day
    ]
    assert_same_rows(
        warehouse.read(STAGING),
        slow.load(slow.stored(awkward_data), first_step_records).values(),
    )

    failed_runs_df = backfill.run()
    assert_same_rows(warehouse.read(STAGING), slow.backfill_orders(awkward_data))
    assert_same_rows(
        failed_runs_df.select("shop_id", "run_day", "outcome"),
        [run for run in slow.ingest_run_report(awkward_data) if run["exit_code"]],
    )
    rejects = list(slow.dead_letter_sink(awkward_data))
    expected_dead_letters = [
        *rejects,
        *(r for r in rejects if r["run_day"] >= resume_day),
    ]
    assert_same_rows(
        recovery.revalidate_dead_letters(load_dead_letters(warehouse)).drop(
            "line_text"
        ),
        expected_dead_letters,
    )

    files = (
        warehouse.read(STAGING).inputFiles() + load_dead_letters(warehouse).inputFiles()
    )
    backfill.run()
    assert (
        warehouse.read(STAGING).inputFiles() + load_dead_letters(warehouse).inputFiles()
        == files
    )
    assert_same_rows(warehouse.read(PROGRESS), slow.resume_backfill(awkward_data))


def test_backfill_loads_only_requested_date_range(spark, warehouse, awkward_data):
    responses_df = read_table(spark, awkward_data.path, "order_pages")
    Backfill(warehouse, responses_df, "2026-03-04", "2026-03-09").run()
    in_range = [r for r in slow.submitted(awkward_data) if 4 <= r["run_day"].day <= 9]
    assert_same_rows(
        warehouse.read(STAGING), slow.load(slow.stored(awkward_data), in_range).values()
    )


def test_batches_span_page_boundaries(spark, datasets, as_if_huge):
    data = datasets("awkward")
    batches_df = reports.build_batch_report(scan_orders(spark, data.path), batch_size=7)
    assert_same_rows(batches_df, slow.batch_running_total(data, size=7))


def test_replay_is_insert_only_and_accounts_for_every_line(
    spark, warehouse, awkward_data
):
    dead_letters_df = read_table(spark, awkward_data.path, "dead_letters")
    report = collect_dicts(recovery.replay(warehouse, dead_letters_df))
    inserted = [row for row in report if row["action"] == "inserted"]
    expected = list(slow.load(slow.stored(awkward_data), inserted).values())
    assert inserted
    assert_same_rows(warehouse.read(STAGING), expected)

    assert set(
        collect_sorted_tuples(recovery.replay(warehouse, dead_letters_df), "action")
    ) == {("skipped",)}
    assert_same_rows(warehouse.read(STAGING), expected)
    [(unrecovered_count,)] = collect_sorted_tuples(
        warehouse.read(recovery.UNRECOVERED), "sum(copies)"
    )
    assert unrecovered_count + sum(row["line_count"] for row in report) == len(
        awkward_data["dead_letters"]
    )


def test_pages_with_oversized_members_load_all_their_orders(spark, warehouse):
    def make_page(shop_id, member):
        records = [
            make_record_json(order_id=str(shop_id * 1000 + n)) for n in range(201)
        ]
        records[7] = f"{records[7][:-1]},{member}}}"
        return make_response(make_page_body(records), shop_id=shop_id)

    pages = [
        make_page(shop_id, member)
        for shop_id, member in enumerate(OVERSIZED_MEMBERS.values())
    ]
    scan = ingest_day(warehouse, create_df(spark, "order_pages", pages), RUN_DAY)
    assert (
        collect_sorted_tuples(scan.runs, "outcome", "loaded_rows")
        == [("loaded", 201)] * 3
    )
    assert warehouse.read(STAGING).count() == 603


def test_single_file_day_is_parsed_on_all_cores(
    spark, warehouse, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    files_per_scan = []
    for day_offset in range(cores):
        day = date.fromisoformat(RUN_DAY) + timedelta(days=day_offset)
        bodies = [
            make_page_body([make_record_json(order_id=str(n))])
            for n in range(20 * cores)
        ]
        pages = [
            make_response(body, shop_id=n, run_day=day) for n, body in enumerate(bodies)
        ]
        pq.write_table(
            create_arrow_table("order_pages", pages), tmp_path / f"{day_offset}.parquet"
        )

    def stage_orders_spy(load, scan):
        files_per_scan.append(scan._rows.inputFiles())
        return stage_orders(load, scan)

    monkeypatch.setattr(
        "orderdock.plans.orders.backfill.stage_orders", stage_orders_spy
    )
    Backfill(
        warehouse, spark.read.parquet(f"{tmp_path}/*.parquet"), RUN_DAY, RUN_DAY
    ).run()
    assert (
        list(map(len, files_per_scan)) == [cores]
        and warehouse.read(STAGING).count() == 20 * cores
    )


def test_run_outcomes_are_computed_in_a_single_pass(spark):
    scan = OrderScan(
        create_df(
            spark,
            "order_pages",
            [make_run_response(1, 500, 0), make_run_response(2, 400, 100)],
        )
    )
    assert 1000 <= count_rows_read(spark, lambda: scan.runs) < 1100
    assert collect_sorted_tuples(scan.runs, "outcome", "loaded_rows") == [
        ("gate_failed", 0),
        ("loaded", 500),
    ]


def test_backfill_rewrites_staging_table_only_on_last_step(
    spark, warehouse, as_if_huge
):
    """The synthetic table has a null ID, a duplicate ID and null statuses. The last day is empty."""
    existing_rows = [(n, 9, None, Decimal(1), PLACED, EARLIER) for n in (None, 1, 5, 5)]
    warehouse.rebuild(STAGING, create_df(spark, STAGING, existing_rows), ORDER_KEY)
    [base_folder] = warehouse.snapshot().folders(STAGING)
    order_ids_by_day = {
        date(2026, 3, 1): [1, 2],
        date(2026, 3, 2): [2, 3],
        date(2026, 3, 3): [],
    }
    pages = []
    for day, ids in order_ids_by_day.items():
        values = {"customer_id": str(day.day), "status": f'"day {day.day}"'}
        records = [make_record_json(order_id=str(n), **values) for n in ids]
        pages.append(make_response(make_page_body(records), run_day=day))

    backfill = Backfill(
        warehouse,
        create_df(spark, "order_pages", pages),
        step_starts=list(order_ids_by_day),
    )
    base_retained = []
    for _, load in backfill.steps():
        load.publish()
        base_retained.append(base_folder in load.folders(STAGING))
    assert base_retained == [True, True, False] and len(load.folders(STAGING)) == 1
    assert collect_sorted_tuples(
        warehouse.read(STAGING), "order_id", "customer_id", "status"
    ) == [
        (None, 9, None),
        (1, 9, "day 1"),
        (2, 1, "day 2"),
        (3, 2, "day 2"),
        (5, 9, None),
        (5, 9, None),
    ]
    assert collect_sorted_tuples(warehouse.read(PROGRESS), "table_rows") == [
        (5,),
        (6,),
        (6,),
    ]
