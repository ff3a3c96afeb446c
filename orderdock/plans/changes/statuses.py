"""Order status transitions, outcome probabilities and daily backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions.days import micros_between
from orderdock.functions.money import negate, coalesce_zero
from orderdock.functions.status import normalize_status
from orderdock.operators.aggregate import aggregate
from orderdock.operators.markov import compute_absorption_probabilities
from orderdock.operators.quantiles import exact_percentiles
from orderdock.operators.sequence import Sequences, lag_value, total
from orderdock.sources.scratch import materialize

TERMINAL_STATUSES = ("delivered", "cancelled", "refunded")

_TRANSITION_KEY = ["from_status", "to_status"]


def steps(changes: DataFrame) -> DataFrame:
    """Return one row per status transition, with the microseconds spent in the previous status."""
    status_events = changes.where("op != 'D' AND status IS NOT NULL").selectExpr(
        "order_id", "lsn", "committed_at", f"{normalize_status('status')} AS to_status"
    )
    return (
        Sequences.of(
            status_events.distinct(), ["order_id"], ["lsn"], sample_from=changes
        )
        .measure(from_status=lag_value("to_status"))
        .where("NOT from_status <=> to_status")
        .measure(since=lag_value("committed_at"))
        .rows.where("from_status IS NOT NULL")
        .selectExpr(
            *_TRANSITION_KEY, f"{micros_between('since', 'committed_at')} AS wait"
        )
    )


def compute_transition_stats(changes: DataFrame) -> DataFrame:
    """Compute the frequency and exact duration percentiles of each status transition."""
    stats = exact_percentiles(
        materialize(steps(changes)), _TRANSITION_KEY, "wait", p50=50, p90=90
    )
    return (
        Sequences.of(materialize(stats), ["from_status"], ["to_status"])
        .measure(leaving=total("group_size"))
        .rows.selectExpr(
            *_TRANSITION_KEY,
            "group_size AS transitions",
            "group_size / leaving AS from_share",
            "p50 / 1e6 AS p50_seconds",
            "p90 / 1e6 AS p90_seconds",
        )
    )


def compute_outcome_probabilities(changes: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching each terminal status from each open status."""
    transition_counts = materialize(
        aggregate(
            steps(changes),
            ["from_status AS source", "to_status AS target"],
            chance="count(*)",
        )
    )
    open_statuses = transition_counts.selectExpr(
        "explode(array(source, target)) AS source"
    ).where(f"source NOT IN {TERMINAL_STATUSES}")
    return aggregate(
        compute_absorption_probabilities(
            transition_counts, TERMINAL_STATUSES
        ).unionByName(open_statuses, allowMissingColumns=True),
        ["source AS status"],
        **{
            f"p_{status}": f"sum(IF(target = '{status}', chance, 0D))"
            for status in TERMINAL_STATUSES
        },
    )


def compute_daily_backlog(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and total amount per status for every day of the log.

    Uses deltas instead of rebuilding the table for each day. A changed order is added to its new
    status and subtracted from its old one, and the running totals are forward-filled over days
    without changes. Both windows process at most one row per key and calendar day, regardless of
    skew by order or status.
    """
    first_day, last_day = changes.selectExpr(
        "coalesce(unix_date(date(min(committed_at))), 0)",
        "coalesce(unix_date(date(max(committed_at))), -1)",
    ).first()
    state_fields = f"coalesce({normalize_status('status')}, '') AS status, {coalesce_zero('amount')} AS amount"
    versions = changes.selectExpr(
        "order_id",
        "unix_date(date(committed_at)) AS day",
        f"struct(lsn, op != 'D' AS present, {state_fields}) AS state",
    ).union(
        snapshot.selectExpr(
            "order_id", f"{first_day}", f"struct(bigint(NULL), true, {state_fields})"
        )
    )

    latest_state_prefix = "max(state) OVER (PARTITION BY order_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING"
    retraction_fields = f"old.present, old.status, -1, {negate('old.amount')}"
    deltas = (
        aggregate(versions, ["order_id", "day"], state="max(state)")
        .selectExpr(
            "day",
            f"{latest_state_prefix} AND 1 PRECEDING) AS old",
            f"{latest_state_prefix} AND CURRENT ROW) AS new",
        )
        .selectExpr(
            "day",
            f"stack(2, {retraction_fields}, new.present, new.status, 1, new.amount) "
            "AS (present, status, orders, amount)",
        )
        .where("present")
    )
    status_window = "OVER (PARTITION BY status ORDER BY day)"
    net_deltas = aggregate(
        deltas, ["status", "day"], orders="sum(orders)", moved="sum(amount)"
    )
    running_totals = net_deltas.selectExpr(
        "status",
        "day",
        f"coalesce(lead(day) {status_window} - 1, {last_day}) AS until",
        f"sum(orders) {status_window} AS order_count",
        f"sum(moved) {status_window} AS amount",
    )
    return (
        running_totals.where("order_count > 0 AND day <= until")
        .selectExpr(
            "explode(sequence(day, until)) AS day", "status", "order_count", "amount"
        )
        .selectExpr(
            "date_from_unix_date(day) AS snapshot_day",
            "status",
            "order_count",
            "amount",
        )
    )
