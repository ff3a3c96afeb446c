"""End-to-end jobs that fetch from the order API and load a full day or retry failed runs."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders.extract import (
    LANDING_TABLE,
    extract_pages,
    fetch_missing_pages,
    page_states,
    generate_runs,
)
from orderdock.plans.orders.ingest import INGEST_RUNS, STAGING, ingest_day, stage_orders
from orderdock.plans.orders.paging import RUN_KEY
from orderdock.plans.orders.reports import build_run_report
from orderdock.plans.orders.scan import OrderScan
from orderdock.schemas import TABLES
from orderdock.sources.api import OrderApi
from orderdock.sources.scratch import materialize, materialize_result
from orderdock.sources.warehouse import Load, Snapshot, Warehouse

# Stores retry responses. A retry supersedes a run's earlier responses from its restart page onward.
REFETCHED = "refetched_pages"


def fetch_and_load(
    warehouse: Warehouse,
    api: OrderApi,
    shops: DataFrame,
    day: str | date,
    loaded_at: datetime | None = None,
    gate: RejectThreshold = RejectThreshold(),
) -> DataFrame:
    """Fetch and load each shop's run for ``day``, and report every run with its ``exit_code``.

    A run with a failed or incomplete fetch publishes no orders, even from its earlier pages.
    Pages already landed by an interrupted job are not refetched.
    """

    def run() -> DataFrame:
        runs = materialize(generate_runs(shops, day, day))
        extract_pages(warehouse, api, runs)
        responses = skew_safe_join(
            read_current_responses(warehouse.snapshot()), runs, RUN_KEY, "left_semi"
        )
        scan = ingest_day(
            warehouse, responses, day, loaded_at, gate, finished_only=True
        )
        return build_run_report(scan.runs)

    return materialize_result(warehouse.spark, run)


def retry_failed_runs(
    warehouse: Warehouse,
    api: OrderApi,
    loaded_at: datetime,
    gate: RejectThreshold = RejectThreshold(),
) -> DataFrame:
    """Refetch each failed run from the page where it failed, and load the runs that recover.

    A run that failed the reject threshold restarts from page 1, since any of its pages may be the
    cause. Earlier responses and dead letters are retained. For each run, the report includes the
    old and new outcomes, the ``requests`` for the pages it reached, its row counts, and the number
    of orders ``inserted`` and ``updated``.
    """
    return materialize_result(
        warehouse.spark, partial(_retry_runs, warehouse, api, loaded_at, gate)
    )


def read_current_responses(snapshot: Snapshot) -> DataFrame:
    """Read the landed responses for each page, excluding those superseded by a later retry."""
    landed = snapshot.read(LANDING_TABLE)
    if REFETCHED not in snapshot:
        return landed
    refetched = snapshot.read(REFETCHED)
    retries = aggregate(
        refetched, RUN_KEY, retries="collect_set(struct(retry_no, restart_page))"
    )
    responses = landed.selectExpr("*", "0 AS retry_no").unionByName(
        refetched.drop("restart_page")
    )
    is_superseded = (
        "exists(retries, r -> r.retry_no > retry_no AND r.restart_page <= page_no)"
    )
    return (
        skew_safe_join(responses, materialize(retries), RUN_KEY, "left")
        .where(f"{is_superseded} IS NOT TRUE")
        .select(*landed.columns)
    )


def _retry_runs(
    warehouse: Warehouse, api: OrderApi, loaded_at: datetime, gate: RejectThreshold
) -> DataFrame:
    snapshot = warehouse.snapshot()
    failed = snapshot.read(INGEST_RUNS).where("outcome != 'loaded'")
    restart_page_expr = "IF(outcome = 'gate_failed', 1, stop_page) AS restart_page"
    runs = materialize(
        failed.selectExpr(*RUN_KEY, "outcome AS old_outcome", restart_page_expr)
    )
    retry_no = snapshot.state(REFETCHED).get("retries", 0) + 1

    def append_refetched(load: Load, responses: DataFrame) -> None:
        schema = f"{TABLES[LANDING_TABLE]}, retry_no int, restart_page bigint"
        load.create_if_absent(REFETCHED, schema, partition_by=["run_day"])
        with_retry_no = responses.selectExpr("*", f"{retry_no} AS retry_no")
        load.append(REFETCHED, skew_safe_join(with_retry_no, runs, RUN_KEY))
        load.record(REFETCHED, retries=retry_no)

    reusable = skew_safe_join(read_current_responses(snapshot), runs, RUN_KEY).where(
        "page_no < restart_page"
    )
    fetch_missing_pages(
        warehouse, api, runs, page_states(reusable, api), append_refetched
    )

    responses = skew_safe_join(
        read_current_responses(warehouse.snapshot()), runs, RUN_KEY, "left_semi"
    )
    scan = OrderScan(responses, gate, finished_only=True)
    with warehouse.load() as load:
        write_counts = _count_writes_by_run(scan.submitted, load)
        load.upsert(STAGING, stage_orders(load, scan, loaded_at))

    outcomes = materialize(runs.join(scan.runs, RUN_KEY))
    requests = skew_safe_join(responses, outcomes, RUN_KEY).where(
        "page_no BETWEEN restart_page AND stop_page"
    )
    return (
        outcomes.join(aggregate(requests, RUN_KEY, requests="count(*)"), RUN_KEY)
        .join(write_counts, RUN_KEY, "left")
        .selectExpr(
            *runs.columns,
            *("requests", "outcome", "outcome = 'loaded' AS recovered"),
            *("valid_rows", "rejected_rows", "loaded_rows"),
            *(f"coalesce({name}, 0) AS {name}" for name in ("inserted", "updated")),
        )
    )


def _count_writes_by_run(incoming: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Count inserts and updates per run against the pre-upsert ``snapshot``.

    A new order counts as an insert for the first run that contains it. All other writes are updates.
    """
    writes = materialize(incoming.select(*RUN_KEY, "order_id").distinct())
    first_runs = aggregate(writes, ["order_id"], run="min(struct(run_day, shop_id))")
    existing = snapshot.read_matching(STAGING, first_runs, values=[])
    inserts = first_runs.join(existing, "order_id", "left_anti")
    count_deltas = writes.selectExpr(*RUN_KEY, "0 AS inserted", "1 AS updated").union(
        inserts.selectExpr(*(f"run.{name}" for name in RUN_KEY), "1", "-1")
    )
    return aggregate(
        count_deltas, RUN_KEY, inserted="sum(inserted)", updated="sum(updated)"
    )
