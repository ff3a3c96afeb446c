"""Daily order ingestion: scan, validate, dead-letter, check the reject threshold and upsert."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderdock.functions.days import end_of_day, timestamp_literal, parse_day
from orderdock.operators.upsert import (
    deduplicate_by_key,
    preserve_insert_only_columns,
    upsert,
)
from orderdock.operators.validation import RejectThreshold
from orderdock.parallel import run_concurrently
from orderdock.plans.maintenance.migrations import (
    STAGING_MIGRATIONS,
    align_to_stored_schema,
)
from orderdock.plans.orders import paging
from orderdock.plans.orders.scan import ARRIVAL_ORDER, OrderScan
from orderdock.schemas import KEYS, TABLES
from orderdock.sources.dead_letters import append_dead_letters
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load, Snapshot, Warehouse

STAGING = "stg_orders"
DEAD_LETTERS = "dead_letters"

# Stores the latest outcome of each run.
INGEST_RUNS = "ingest_runs"
_RUNS_SCHEMA = (
    "shop_id bigint, run_day date, outcome string, stop_page bigint, valid_rows bigint, "
    "rejected_rows bigint, loaded_rows bigint"
)

ORDER_KEY = KEYS[STAGING]

# An order's customer is set on insert and never updated.
INSERT_ONLY = ["customer_id"]

log = logging.getLogger(__name__)


def ingest_day(
    warehouse: Warehouse,
    responses: DataFrame,
    day: str | date,
    loaded_at: datetime | None = None,
    gate: RejectThreshold = RejectThreshold(),
    finished_only: bool = False,
) -> OrderScan:
    """Load every shop's run for ``day`` into the staging table and record each run's outcome.

    A failed run modifies no orders and doesn't block other runs, but its rejects are still
    dead-lettered. ``loaded_at`` defaults to midnight at the end of the day, which makes reruns
    idempotent. The returned scan holds the run outcomes and submitted records. It is backed by
    scratch storage, so call this inside a ``scratch_scope`` to release it when you are done.
    """
    day = parse_day(day)
    scan = OrderScan(paging.filter_run_days(responses, day, day), gate, finished_only)
    with warehouse.load() as load:
        create_order_tables(load)
        load.upsert(STAGING, stage_orders(load, scan, loaded_at))
    log.info("published the orders of %s", day)
    return scan


def create_order_tables(load: Load) -> None:
    """Create the staging and run outcome tables if they don't exist."""
    load.create_if_absent(STAGING, TABLES[STAGING], ORDER_KEY)
    load.create_if_absent(INGEST_RUNS, _RUNS_SCHEMA, paging.RUN_KEY)


def stage_orders(
    load: Load, scan: OrderScan, loaded_at: datetime | None = None
) -> DataFrame:
    """Write a scan's rejects and run outcomes, and return the staging rows to upsert.

    Rejects are written outside the load transaction, so they persist even if it fails.
    """
    incoming, *_ = run_concurrently(
        load.spark,
        partial(
            materialize, deduplicate_orders(with_loaded_at(scan.submitted, loaded_at))
        ),
        partial(append_dead_letters, scan.rejects, load.warehouse.path(DEAD_LETTERS)),
        partial(load.upsert, INGEST_RUNS, scan.runs),
    )
    existing = load.read_matching(STAGING, incoming, INSERT_ONLY)
    return to_staging_schema(
        preserve_insert_only_columns(incoming, existing, ORDER_KEY, INSERT_ONLY), load
    )


def to_staging_schema(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Align validated orders with the staging table's current, migrated schema."""
    return align_to_stored_schema(orders, snapshot, STAGING, STAGING_MIGRATIONS)


def read_staged_orders(snapshot: Snapshot) -> DataFrame:
    """Read the staging table in the order record schema, regardless of applied migrations."""
    renamed = snapshot.read(STAGING).withColumnRenamed("order_status", "status")
    return renamed.to(StructType.fromDDL(TABLES[STAGING]))


def with_loaded_at(records: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a ``loaded_at`` column, defaulting to midnight at the end of each record's run day."""
    loaded_at_expr = (
        timestamp_literal(loaded_at) if loaded_at else end_of_day("run_day")
    )
    return records.selectExpr("*", f"{loaded_at_expr} AS loaded_at")


def deduplicate_orders(records: DataFrame) -> DataFrame:
    """Keep each order's latest record, with the customer and ``first_day`` from its earliest."""
    with_first_day = records.selectExpr("*", "run_day AS first_day")
    return deduplicate_by_key(
        with_first_day, ORDER_KEY, ARRIVAL_ORDER, [*INSERT_ONLY, "first_day"]
    )


def preview_staging_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of upserting ``incoming`` into the staging rows, without writing it."""
    return upsert(existing, incoming, ORDER_KEY, ARRIVAL_ORDER, INSERT_ONLY)
