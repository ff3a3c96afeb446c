"""Maintain a mirror of the source order table from its change data capture (CDC) log.

Changes are applied by log sequence number (``lsn``), never by commit time. Each carries a full row
image, so only the latest change per order matters. Deleted orders are kept as tombstones so that
an older, late-arriving change cannot reinsert them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderdock.functions.compare import differing_fields
from orderdock.functions.days import timestamp_literal
from orderdock.operators.aggregate import aggregate
from orderdock.operators.upsert import deduplicate_by_key
from orderdock.schemas import ORDER_FIELDS, ORDER_VALUES
from orderdock.sources.warehouse import Warehouse

MIRROR = "orders_mirror"

ORDER_VALUES_STRUCT = f"struct({', '.join(ORDER_VALUES)})"


def snapshot_to_mirror_rows(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to the mirror schema, with a null LSN that sorts before any change."""
    return snapshot.selectExpr(
        *ORDER_FIELDS, "bigint(NULL) AS last_lsn", "false AS is_deleted"
    )


def changes_to_mirror_rows(changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert changes to the mirror schema. Only op 'D' produces a tombstone."""
    value_exprs = (f"IF(op = 'D', NULL, {c}) AS {c}" for c in ORDER_VALUES)
    return changes.selectExpr(
        "order_id",
        *value_exprs,
        "lsn AS last_lsn",
        "op = 'D' AS is_deleted",
        *extra_exprs,
    )


def get_latest_per_order(mirror_rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(mirror_rows, ["order_id"], ["last_lsn"])


def present(mirror_rows: DataFrame) -> DataFrame:
    return mirror_rows.where("NOT is_deleted").drop("is_deleted")


def get_current_orders(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the non-deleted orders after all changes, using one aggregation and no writes."""
    return present(
        get_latest_per_order(
            snapshot_to_mirror_rows(snapshot).union(changes_to_mirror_rows(changes))
        )
    )


def init_mirror(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Create the mirror table from a snapshot if it does not exist."""
    if MIRROR not in warehouse.snapshot():
        warehouse.rebuild(MIRROR, snapshot_to_mirror_rows(snapshot), ["order_id"])


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, up_to_lsn: int | None = None
) -> None:
    """Upsert changes after the last applied LSN and record the new LSN in the same commit."""
    with warehouse.load() as load:
        pending, last_lsn = filter_lsn_range(
            changes, load.state(MIRROR).get("last_lsn"), up_to_lsn
        )
        if last_lsn is not None:
            load.upsert(MIRROR, get_latest_per_order(changes_to_mirror_rows(pending)))
            load.record(MIRROR, last_lsn=last_lsn)


def filter_lsn_range(
    changes: DataFrame, after_lsn: int | None, up_to_lsn: int | None
) -> tuple[DataFrame, int | None]:
    """Return changes in ``(after_lsn, up_to_lsn]`` and their max LSN. Either bound may be None."""
    if after_lsn is not None:
        changes = changes.where(f"lsn > {after_lsn:d}L")
    if up_to_lsn is not None:
        changes = changes.where(f"lsn <= {up_to_lsn:d}L")
    return changes, changes.selectExpr("max(lsn)").first()[0]


def compute_lsn_boundaries(changes: DataFrame, increments: int) -> list[int | None]:
    """Return upper LSN bounds that split the log into similar-sized batches; the last is None."""
    probabilities = [n / increments for n in range(1, increments)]
    return [*map(int, changes.approxQuantile("lsn", probabilities, 0.01)), None]


def get_orders_as_of(
    snapshot: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconstruct the order table using only the changes committed before ``as_of``."""
    versions = (
        snapshot_to_mirror_rows(snapshot)
        .selectExpr("*", "false AS later")
        .union(
            changes_to_mirror_rows(
                changes, f"committed_at >= {timestamp_literal(as_of)}"
            )
        )
    )
    state_expr = f"struct(last_lsn, is_deleted, {', '.join(ORDER_VALUES)})"
    orders = aggregate(
        versions,
        ["order_id"],
        state=f"max({state_expr}) FILTER (WHERE NOT later)",
        changed_later="max(later)",
    )
    return orders.where("NOT state.is_deleted").selectExpr(
        "order_id",
        *(f"state.{c}" for c in [*ORDER_VALUES, "last_lsn"]),
        "changed_later",
    )


def find_order_mismatches(feed_orders: DataFrame, log_orders: DataFrame) -> DataFrame:
    """Return orders that are missing from either table or whose values differ between them."""
    joined = feed_orders.selectExpr("order_id", f"{ORDER_VALUES_STRUCT} AS feed").join(
        log_orders.selectExpr("order_id", f"{ORDER_VALUES_STRUCT} AS log"),
        "order_id",
        "full",
    )
    mismatch_type = """CASE
        WHEN log IS NULL THEN 'only_feed' WHEN feed IS NULL THEN 'only_log' ELSE 'different'
    END"""
    diff_expr = differing_fields("feed", "log", ORDER_VALUES)
    return joined.where("NOT feed <=> log").selectExpr(
        "order_id",
        f"{mismatch_type} AS verdict",
        f"IF(verdict = 'different', {diff_expr}, NULL) AS differing_fields",
        *(
            f"{side}.{c} AS {side}_{c}"
            for c in ("status", "amount")
            for side in ("feed", "log")
        ),
    )
