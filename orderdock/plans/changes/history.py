"""Build each order's version history from the change log and detect sequence errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.operators.constraints import find_violations
from orderdock.operators.sequence import Sequences, lead_value, lag_value, running_sum
from orderdock.plans.changes.mirror import ORDER_VALUES_STRUCT

_SEQUENCE_ERROR_RULES = {
    "insert_existing": "op = 'I' AND was_present",
    "update_missing": "op = 'U' AND NOT was_present",
    "delete_missing": "op = 'D' AND NOT was_present",
    "unknown_op": "op NOT IN ('I', 'U', 'D')",
    "clock_backwards": "committed_at < before.committed_at",
}


def build_timeline(snapshot: DataFrame, changes: DataFrame) -> Sequences:
    """Return each order's snapshot row (null ``lsn``) followed by its deduplicated changes."""
    events = changes.distinct().unionByName(snapshot, allowMissingColumns=True)
    return Sequences.of(events, ["order_id"], ["lsn"], sample_from=changes)


def build_version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with each version's LSN range and validity period.

    No-op changes create no version. A delete only closes the current version.
    """
    timeline = build_timeline(
        snapshot.selectExpr("order_id", f"{ORDER_VALUES_STRUCT} AS state"),
        changes.selectExpr(
            "order_id",
            "lsn",
            "committed_at",
            f"IF(op = 'D', NULL, {ORDER_VALUES_STRUCT}) AS state",
        ),
    )
    return (
        timeline.measure(before=lag_value("state"))
        .where("NOT state <=> before")
        .measure(
            version_no=running_sum("int(state IS NOT NULL)"),
            ending=lead_value("struct(lsn, committed_at)"),
        )
        .rows.where("state IS NOT NULL")
        .selectExpr(
            "order_id",
            "version_no",
            "state.*",
            "lsn AS from_lsn",
            "ending.lsn AS to_lsn",
            "committed_at AS valid_from",
            "ending.committed_at AS valid_to",
            "ending IS NULL AS is_current",
        )
    )


def find_sequence_errors(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Detect signs of lost or replayed changes, returning one row per change and violated rule."""
    timeline = build_timeline(
        snapshot.select("order_id"),
        changes.select("order_id", "lsn", "committed_at", "op"),
    )
    with_previous = timeline.measure(
        before=lag_value("struct(lsn, committed_at, op)")
    ).rows.selectExpr(
        "*", "before IS NOT NULL AND NOT before.op <=> 'D' AS was_present"
    )
    return find_violations(with_previous, _SEQUENCE_ERROR_RULES).selectExpr(
        "lsn", "rule AS fault", "order_id", "before.lsn AS previous_lsn"
    )
