"""CDC jobs and reports that run against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions.days import utc_datetime
from orderdock.plans.changes import daily_totals, history, identities, mirror, statuses
from orderdock.plans.orders.ingest import preview_staging_upsert, with_loaded_at
from orderdock.plans.orders.queries import scan_orders
from orderdock.sources.dataset import read_table
from orderdock.sources.warehouse import Warehouse


def cdc_apply_orders(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Apply the CDC log incrementally to a staging table mirror and return non-deleted orders."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mirror.init_mirror(warehouse, snapshot)
    for up_to_lsn in mirror.compute_lsn_boundaries(changes, increments):
        mirror.apply_changes(warehouse, changes, up_to_lsn)
    return mirror.present(warehouse.read(mirror.MIRROR))


def cdc_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of every order with its validity range (SCD Type 2)."""
    versions = history.build_version_history(
        *_read_snapshot_and_changes(spark, data_dir)
    )
    return Warehouse.temporary(spark).rebuild("order_history", versions)


def cdc_orders_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = utc_datetime(2026, 3, 20, 12)
) -> DataFrame:
    """Return the orders as they were at ``as_of``, flagging those that have changed since."""
    return mirror.get_orders_as_of(*_read_snapshot_and_changes(spark, data_dir), as_of)


def cdc_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check CDC log integrity. For example, an update to a missing order implies a lost change."""
    return history.find_sequence_errors(*_read_snapshot_and_changes(spark, data_dir))


def cdc_incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored daily totals from the CDC log and return the applied deltas."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    daily_totals.init_totals(warehouse, snapshot)
    daily_totals.update_totals(warehouse, changes)
    return daily_totals.get_net_deltas(warehouse)


def reconcile_feed_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between the tables built from the API and the CDC log."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    feed_orders = preview_staging_upsert(
        snapshot, with_loaded_at(scan_orders(spark, data_dir).submitted)
    )
    return mirror.find_order_mismatches(
        feed_orders, mirror.get_current_orders(snapshot, changes)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each status transition."""
    return statuses.compute_transition_stats(
        read_table(spark, data_dir, "order_changes")
    )


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day order count and total amount per normalized status."""
    return statuses.compute_daily_backlog(*_read_snapshot_and_changes(spark, data_dir))


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate terminal status probabilities per open status from historical transition rates."""
    return statuses.compute_outcome_probabilities(
        read_table(spark, data_dir, "order_changes")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are linked by orders reassigned between them."""
    return identities.build_identity_clusters(
        read_table(spark, data_dir, "order_changes")
    )


def _read_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stg_orders"), read_table(
        spark, data_dir, "order_changes"
    )
