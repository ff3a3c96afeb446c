"""Order counts and amounts per order day, maintained incrementally from the change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.money import negate, coalesce_zero
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import lag_value
from orderdock.operators.upsert import deduplicate_by_key
from orderdock.parallel import run_concurrently
from orderdock.plans.changes.history import build_timeline
from orderdock.plans.changes.mirror import filter_lsn_range
from orderdock.schemas import AMOUNT
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Warehouse

TOTALS = "daily_totals"
DELTAS = "daily_total_deltas"

# Each order's current contribution to the totals, which its next change must retract.
CONTRIBUTIONS = "daily_total_shares"

_DELTA_KEY = ["commit_day", "order_day"]
_DELTA_SCHEMA = (
    f"commit_day date, order_day date, count_delta bigint, amount_delta {AMOUNT}"
)
_CONTRIBUTION = (
    f"struct(date(ordered_at) AS order_day, {coalesce_zero('amount')} AS amount)"
)


def init_totals(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Initialise the totals from a snapshot, unless they already exist."""
    with warehouse.load() as load:
        if TOTALS not in load:
            contributions = snapshot.selectExpr("order_id", f"{_CONTRIBUTION} AS share")
            totals = aggregate(
                contributions,
                ["share.order_day"],
                order_count="count(*)",
                amount="sum(share.amount)",
            )
            run_concurrently(
                load.spark,
                partial(load.replace, CONTRIBUTIONS, contributions, ["order_id"]),
                partial(load.replace, TOTALS, totals, ["order_day"]),
            )
            load.create_if_absent(DELTAS, _DELTA_SCHEMA)


def update_totals(
    warehouse: Warehouse, changes: DataFrame, up_to_lsn: int | None = None
) -> None:
    """Apply changes after the checkpointed LSN, and advance the checkpoint in the same load."""
    with scratch_scope(), warehouse.load() as load:
        pending, last_lsn = filter_lsn_range(
            changes, load.state(TOTALS).get("last_lsn"), up_to_lsn
        )
        if last_lsn is None:
            return
        events = pending.selectExpr(
            "order_id",
            "lsn",
            "date(committed_at) AS commit_day",
            f"IF(op = 'D', NULL, {_CONTRIBUTION}) AS share",
        )
        changed_keys = events.select("order_id").distinct()
        deltas = materialize(
            _compute_deltas(load.read_matching(CONTRIBUTIONS, changed_keys), events)
        )
        daily_increments = deltas.selectExpr(
            "order_day", "count_delta AS order_count", "amount_delta AS amount"
        )
        run_concurrently(
            load.spark,
            partial(load.append, DELTAS, deltas),
            partial(load.add, TOTALS, daily_increments),
            partial(
                load.upsert,
                CONTRIBUTIONS,
                deduplicate_by_key(events, ["order_id"], ["lsn"]),
            ),
        )
        load.record(TOTALS, last_lsn=last_lsn)


def get_net_deltas(warehouse: Warehouse) -> DataFrame:
    """Return the net deltas per commit day and order day, across all updates so far."""
    return _aggregate_deltas(warehouse.read(DELTAS))


def _compute_deltas(contributions: DataFrame, events: DataFrame) -> DataFrame:
    retraction = f"before.order_day, -1, {negate('before.amount')}"
    deltas = (
        build_timeline(contributions, events)
        .measure(before=lag_value("share"))
        .rows.where("lsn IS NOT NULL")
        .selectExpr(
            "commit_day",
            f"stack(2, {retraction}, share.order_day, 1, share.amount) "
            "AS (order_day, count_delta, amount_delta)",
        )
    )
    return _aggregate_deltas(deltas.where("order_day IS NOT NULL"))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    net_deltas = aggregate(
        deltas,
        _DELTA_KEY,
        count_delta="sum(count_delta)",
        amount_delta="sum(amount_delta)",
    )
    return net_deltas.where("count_delta != 0 OR amount_delta != 0")
