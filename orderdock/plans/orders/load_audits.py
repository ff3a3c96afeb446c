"""Read-only audits of how loading the scanned records affects the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions.compare import differing_fields
from orderdock.functions.money import coalesce_zero
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, first, lag_value
from orderdock.operators.upsert import filter_matching_keys, with_stored_row
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING
from orderdock.plans.orders.paging import PAGE_KEY
from orderdock.plans.orders.scan import ARRIVAL_ORDER, OrderScan
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Snapshot

_UPDATE_COLUMNS = ["status", "amount", "ordered_at"]
_UPDATED_VALUES = f"struct({', '.join(_UPDATE_COLUMNS)})"


def classify_upsert_actions(stored: DataFrame, submitted: DataFrame) -> DataFrame:
    """Classify each submitted order as an insert, update or restamp (load timestamp only)."""
    latest = aggregate(
        submitted,
        ORDER_KEY,
        submissions="count(*)",
        new=f"max_by({_UPDATED_VALUES}, struct({', '.join(ARRIVAL_ORDER)}))",
    )
    changed_fields = differing_fields("old", "new", _UPDATE_COLUMNS)
    action = (
        f"IF(old IS NULL, 'insert', IF({changed_fields} = '', 'restamp', 'update'))"
    )
    existing = stored.selectExpr("order_id", f"{_UPDATED_VALUES} AS old")
    return latest.join(existing, ORDER_KEY, "left").selectExpr(
        "order_id",
        "submissions",
        f"{action} AS action",
        f"IF(action = 'update', {changed_fields}, NULL) AS changed_fields",
        f"new.amount - {coalesce_zero('old.amount')} AS amount_delta",
    )


def find_conflicts(stored: DataFrame, submitted: DataFrame) -> DataFrame:
    """Find records whose customer ID the upsert ignores or that move ``ordered_at`` backwards."""
    columns = ["order_id", "customer_id", "ordered_at"]
    records = materialize(submitted.selectExpr(*ARRIVAL_ORDER, *columns))
    existing = filter_matching_keys(
        stored, records.select("order_id").distinct(), ORDER_KEY
    )
    # Stored rows have null arrival-order columns, so they sort before all submitted records.
    writes = records.unionByName(
        existing.selectExpr(*columns), allowMissingColumns=True
    )
    return (
        Sequences.of(writes, ORDER_KEY, ARRIVAL_ORDER, sample_from=records)
        .measure(
            held_customer_id=first("customer_id"),
            held_ordered_at=lag_value("ordered_at"),
        )
        .rows.selectExpr(
            *PAGE_KEY,
            "pos",
            "order_id",
            "customer_id",
            "held_customer_id",
            "ordered_at",
            "held_ordered_at",
            "customer_id != held_customer_id AS customer_ignored",
            "ordered_at < held_ordered_at AS time_regressed",
        )
        .where("customer_ignored OR time_regressed")
    )


def find_unloaded_orders(stored: DataFrame, scan: OrderScan) -> DataFrame:
    """Find orders missing from staging that the API delivered only as rejects or in failed runs."""
    delivered = aggregate(
        scan.records_where("order_id IS NOT NULL", "outcome = 'loaded' AS run_loaded"),
        ORDER_KEY,
        rejected_records="count_if(NOT is_valid)",
        rolled_back_records="count_if(is_valid)",
        first_day="min(run_day)",
        last_day="max(run_day)",
        last_shop_id="max(struct(run_day, shop_id)).shop_id",
        loaded="bool_or(is_valid AND run_loaded)",
    )
    return (
        delivered.where("NOT loaded")
        .drop("loaded")
        .join(stored, ORDER_KEY, "left_anti")
    )


def compute_rerun_effects(
    before: Snapshot, after: Snapshot, submitted: DataFrame
) -> DataFrame:
    """Return the current row for each order in a rerun, flagging those the rerun reverted."""
    order_ids = materialize(submitted.select("order_id").distinct())
    previous = before.read_matching(STAGING, order_ids)
    current = after.read_matching(STAGING, order_ids)
    changed_fields = differing_fields("stored", _UPDATED_VALUES, _UPDATE_COLUMNS)
    return with_stored_row(current, previous, ORDER_KEY).selectExpr(
        *current.columns,
        "stored.status AS status_before",
        f"{changed_fields} != '' AS set_back",
    )
