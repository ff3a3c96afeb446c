"""Sessionize storefront events into a session fact table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from orderdock.functions.money import is_finite
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, lag_value, running_sum
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Warehouse

SESSION_FACT = "fct_sessions"

SESSION_GAP = timedelta(minutes=30)

# Maps each session measure to its aggregate function and per-event input expression.
_MEASURES = {
    "started_at": ("min", "ts"),
    "ended_at": ("max", "ts"),
    "event_count": ("sum", "1"),
    "views": ("sum", "int(event_type = 'view')"),
    "clicks": ("sum", "int(event_type = 'click')"),
    "purchases": ("sum", "int(event_type = 'purchase')"),
    "purchase_value": (
        "sum",
        f"IF(event_type = 'purchase' AND {is_finite('value')}, value, 0D)",
    ),
    "first_view": ("min", "IF(event_type = 'view', ts, NULL)"),
    "last_purchase": ("max", "IF(event_type = 'purchase', ts, NULL)"),
}


def build_session_fact(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, splitting sessions on inactivity longer than ``gap``.

    A session is ``converted`` if it contains a purchase after one of its views.

    Events in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated
    per bucket before the shuffle. This reduces even billions of bot clicks to a few rows per hour.
    """
    gap_us = gap // timedelta(microseconds=1)
    to_micros = "unix_micros(timestamp({}))".format
    bucket_expr = (
        f"{to_micros('ts')} - pmod({to_micros('ts')}, {gap_us + 1}) AS stretch"
    )
    bucket_aggs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in _MEASURES.items()
    }
    buckets = materialize(aggregate(events, ["user_id", bucket_expr], **bucket_aggs))

    new_session = f"before IS NULL OR {to_micros('started_at')} - {to_micros('before')} > {gap_us}"
    sessionized = (
        Sequences.of(buckets, ["user_id"], ["stretch"])
        .measure(before=lag_value("ended_at"))
        .measure(session_no=running_sum(f"int({new_session})"))
    )
    session_aggs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in _MEASURES.items()
    }
    return aggregate(
        sessionized.rows, ["user_id", "session_no"], **session_aggs
    ).selectExpr(
        "* EXCEPT (first_view, last_purchase)",
        "(last_purchase > first_view) IS TRUE AS converted",
    )


def rebuild_session_fact(
    warehouse: Warehouse, events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Rebuild and overwrite the session fact table."""
    with scratch_scope():
        return warehouse.rebuild(SESSION_FACT, build_session_fact(events, gap))
