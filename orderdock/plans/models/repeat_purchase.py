"""Predict the probability that a customer orders again in the 28 days after a cutoff.

The model is trained on features as of four weeks before the cutoff, so all labels are known by the
cutoff. No data at or after the cutoff leaks into the features or the training set.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from orderdock.functions.days import timestamp_literal, micros_between
from orderdock.operators.aggregate import aggregate
from orderdock.plans.models import logistic

HORIZON = timedelta(days=28)

# Cap order age so that decades-old outliers can't dominate a feature.
_MAX_AGE_DAYS = 365

_FEATURES = (
    "ln(prior_orders)",
    "prior_orders = 1",
    "idle_days / 30",
    "ln(1 + idle_days)",
    "ln(1 + tenure_days)",
    "ln(0.01 + fortnight_weight)",
    "ln(0.01 + season_weight)",
    "ln(1 + prior_orders * idle_days / (1 + tenure_days))",
    "mean_log_amount",
)


def build_customer_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features as of ``cutoff`` and a ``returned`` label for customers with prior orders."""
    start = timestamp_literal(cutoff)
    end = timestamp_literal(cutoff + HORIZON)
    age_days = (
        f"least({micros_between('ordered_at', start)} / 86400e6, {_MAX_AGE_DAYS})"
    )
    orders_with_age = orders.where(f"ordered_at < {end}").selectExpr(
        "customer_id", "amount", f"IF(ordered_at < {start}, {age_days}, NULL) AS age"
    )
    return aggregate(
        orders_with_age,
        ["customer_id"],
        prior_orders="count(age)",
        returned="bool_or(age IS NULL)",
        idle_days="min(age)",
        tenure_days="max(age)",
        fortnight_weight="sum(exp(-age / 14))",
        season_weight="sum(exp(-age / 60))",
        mean_log_amount="avg(ln(1 + greatest(double(amount), 0))) FILTER (WHERE age IS NOT NULL)",
    ).where("prior_orders > 0")


def train(orders: DataFrame, cutoff: datetime, path: str) -> None:
    logistic.train(
        build_customer_features(orders, cutoff - HORIZON), _FEATURES, "returned", path
    )


def score(orders: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Return each customer's four-week reorder probability at ``cutoff`` and the actual label."""
    scored = logistic.score(build_customer_features(orders, cutoff), _FEATURES, path)
    return scored.select("customer_id", "prior_orders", "returned", "probability")
