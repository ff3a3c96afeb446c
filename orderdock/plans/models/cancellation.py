"""Predict order cancellation risk from amount, time of day and customer history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderdock.functions.days import timestamp_literal
from orderdock.functions.status import has_status
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.plans.models import logistic

# Smoothing strength: at this many orders, a customer's rate and the global rate have equal weight.
_PRIOR_ORDERS = 25

_LOG_AMOUNT = "ln(1 + greatest(double(amount), 0))"

_FEATURES = (
    # Amounts above roughly 1,000 are often errors, so they get a separate slope.
    f"least({_LOG_AMOUNT}, 7)",
    f"least(greatest({_LOG_AMOUNT} - 7, 0), 3)",
    *(f"hour(ordered_at) DIV 6 = {daypart}" for daypart in range(3)),
    "customer_lift",
)

_CUSTOMER_STATS_SCHEMA = "customer_id bigint, orders bigint, cancellations bigint"


def train(orders: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on orders before ``cutoff`` and save the customer statistics and model weights."""
    train_orders = _label_orders(orders).where(
        f"ordered_at < {timestamp_literal(cutoff)}"
    )
    stats = aggregate(
        train_orders,
        ["customer_id"],
        orders="count(*)",
        cancellations="count_if(cancelled)",
    )
    stats.write.parquet(f"{path}/customers")
    examples = _with_customer_lift(train_orders, path, leave_own_out=True)
    logistic.train(examples, _FEATURES, "cancelled", f"{path}/weights")


def score(orders: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Return the cancellation probability and actual label for orders at or after ``cutoff``."""
    holdout_orders = _label_orders(orders).where(
        f"ordered_at >= {timestamp_literal(cutoff)}"
    )
    examples = _with_customer_lift(holdout_orders, path, leave_own_out=False)
    scored = logistic.score(examples, _FEATURES, f"{path}/weights")
    return scored.select("order_id", "cancelled", "probability")


def _label_orders(orders: DataFrame) -> DataFrame:
    label_expr = f"{has_status('status', ['cancelled'])} AS cancelled"
    return orders.selectExpr(
        "order_id", "customer_id", "amount", "ordered_at", label_expr
    )


def _with_customer_lift(orders: DataFrame, path: str, leave_own_out: bool) -> DataFrame:
    """Add the log ratio of the customer's smoothed cancellation rate to the global rate.

    For training, ``leave_own_out`` excludes each order from its own customer's statistics
    (leave-one-out encoding) to prevent target leakage.
    """
    stats = orders.sparkSession.read.schema(_CUSTOMER_STATS_SCHEMA).parquet(
        f"{path}/customers"
    )
    base_rate = stats.selectExpr(
        "(coalesce(sum(cancellations), 0) + 1) / (coalesce(sum(orders), 0) + 2)"
    ).first()[0]
    total = "coalesce(orders, 0)"
    cancellations = "coalesce(cancellations, 0)"
    if leave_own_out:
        total = f"{total} - 1"
        cancellations = f"{cancellations} - int(cancelled)"
    lift = f"ln((({cancellations}) / {base_rate}D + {_PRIOR_ORDERS}) / ({total} + {_PRIOR_ORDERS}))"
    return skew_safe_join(orders, stats, ["customer_id"], "left").selectExpr(
        *orders.columns, f"{lift} AS customer_lift"
    )
