"""Order jobs and reports over a dataset directory. Jobs write only to a working copy."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions.days import parse_day, utc_datetime
from orderdock.operators.skew import repartition_small_input
from orderdock.plans.orders import feed_audits, load_audits, recovery, reports
from orderdock.plans.orders.backfill import PROGRESS, Backfill
from orderdock.plans.orders.ingest import STAGING, ingest_day
from orderdock.plans.orders.records import validate_messages
from orderdock.plans.orders.scan import OrderScan, evaluate_runs
from orderdock.schemas import ORDER_FIELDS
from orderdock.sources.dataset import read_table, create_working_copy
from orderdock.sources.dead_letters import append_dead_letters, read_dead_letters
from orderdock.sources.scratch import scratch_folder

DEFAULT_DAY = "2026-03-20"


def ingest_orders(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Run the daily ingest for ``day`` and return the published staging table."""
    run_day = parse_day(day)
    warehouse = create_working_copy(spark, data_dir, STAGING)
    ingest_day(warehouse, read_table(spark, data_dir, "order_pages"), run_day)
    return warehouse.read(STAGING)


def backfill_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: str | date = date.min,
    last_day: str | date = date.max,
) -> DataFrame:
    """Backfill a date range (all recorded days by default) and return the staging table."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    Backfill(
        warehouse, read_table(spark, data_dir, "order_pages"), first_day, last_day
    ).run()
    return warehouse.read(STAGING)


def resume_backfill(
    spark: SparkSession, data_dir: str, stop_day: str = "2026-03-15"
) -> DataFrame:
    """Simulate recovery: abort a backfill with ``stop_day`` written but unpublished, then resume.

    Returns the progress table, which shows which backfill attempt published each day.
    """
    stop_date = parse_day(stop_day)
    warehouse = create_working_copy(spark, data_dir, STAGING)
    responses = read_table(spark, data_dir, "order_pages")
    backfill = Backfill(
        warehouse, responses, step_starts=[stop_date, stop_date + timedelta(days=1)]
    )
    for days, load in backfill.steps():
        if days[0] >= stop_date:
            break
        load.publish()
    backfill.run()
    return warehouse.read(PROGRESS)


def rerun_order_day(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    loaded_at: datetime = utc_datetime(2026, 4, 1),
) -> DataFrame:
    """Re-ingest ``day`` after a full backfill and report which orders revert to older values."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    responses = read_table(spark, data_dir, "order_pages")
    Backfill(warehouse, responses).run()
    before = warehouse.snapshot()
    rerun = ingest_day(warehouse, responses, day, loaded_at)
    return load_audits.compute_rerun_effects(
        before, warehouse.snapshot(), rerun.submitted
    )


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records to dead-letter files, then read back and revalidate each line."""
    path = scratch_folder(spark, "dead-letters")
    append_dead_letters(scan_orders(spark, data_dir).rejects, path)
    return recovery.revalidate_dead_letters(read_dead_letters(spark, path))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by month and error, separating rerun duplicates and unreadable lines."""
    return recovery.triage_dead_letters(read_table(spark, data_dir, "dead_letters"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored dead letters and insert the recovered orders that are missing from staging."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    return recovery.replay(warehouse, read_table(spark, data_dir, "dead_letters"))


def rest_fetch_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retry policy to each recorded page and report attempts, backoff and result."""
    return reports.build_fetch_report(read_table(spark, data_dir, "order_pages"))


def rest_paginated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's raw records up to its stop page, numbered in arrival order."""
    return reports.extract_raw_records(read_table(spark, data_dir, "order_pages"))


def coerce_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each topic message's five order fields to typed values, or null on failure."""
    messages = read_table(spark, data_dir, "order_messages").select(
        "message_id", "payload"
    )
    return (
        validate_messages(repartition_small_input(messages))
        .selectExpr("message_id", *ORDER_FIELDS)
        .distinct()
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanned record as a typed order or as a reject with its invalid fields."""
    return reports.build_validation_report(scan_orders(spark, data_dir))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's counts and failure reason, if any, for daily monitoring."""
    return reports.build_run_report(
        evaluate_runs(read_table(spark, data_dir, "order_pages"))
    )


def page_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scanned page's records and the orders duplicated from earlier pages."""
    return reports.build_page_report(scan_orders(spark, data_dir))


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders a backfill would insert, update or only give a new load timestamp."""
    stored = read_table(spark, data_dir, STAGING)
    return load_audits.classify_upsert_actions(
        stored, scan_orders(spark, data_dir).submitted
    )


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a backfill's silent conflicts: ignored customer IDs and timestamp regressions."""
    stored = read_table(spark, data_dir, STAGING)
    return load_audits.find_conflicts(stored, scan_orders(spark, data_dir).submitted)


def unloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered orders that a full backfill would not load, and the run to retry for each."""
    return load_audits.find_unloaded_orders(
        read_table(spark, data_dir, STAGING), scan_orders(spark, data_dir)
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's stop page and any later data that an incorrect ``has_more`` would drop."""
    return feed_audits.build_pagination_report(
        read_table(spark, data_dir, "order_pages")
    )


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API failures, throttling and response times per shop and day."""
    return feed_audits.build_health_report(read_table(spark, data_dir, "order_pages"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the feed each day."""
    return feed_audits.detect_schema_drift(read_table(spark, data_dir, "order_pages"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of arrival lag in days, for sizing the rerun lookback window."""
    stored = read_table(spark, data_dir, STAGING)
    return feed_audits.compute_arrival_lags(stored, scan_orders(spark, data_dir))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's daily row count to its prior week to detect silent outages and spikes."""
    return feed_audits.detect_volume_anomalies(
        evaluate_runs(read_table(spark, data_dir, "order_pages"))
    )


def scan_orders(spark: SparkSession, data_dir: str) -> OrderScan:
    """Scan and validate every recorded run."""
    return OrderScan(read_table(spark, data_dir, "order_pages"))
