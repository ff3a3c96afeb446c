"""Detect id gaps, duplicate submissions and amount outliers in staged orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions.days import micros_between
from orderdock.functions.money import abs_diff
from orderdock.operators.quantiles import exact_percentiles
from orderdock.operators.sequence import (
    Sequences,
    last_non_null,
    position,
    lag_value,
    running_sum,
)
from orderdock.operators.skew import skew_safe_join
from orderdock.sources.scratch import materialize


def find_id_gaps(orders: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each range of missing order ids and how many of those ids appear in ``rejected``.

    Stored and rejected ids are unioned into one ordered sequence, which avoids exploding the
    ranges or using a range join.
    """
    dead_lettered_ids = (
        rejected.select("order_id")
        .dropna()
        .distinct()
        .join(orders, "order_id", "left_anti")
    )
    all_ids = orders.selectExpr("order_id", "0 AS lost").union(
        materialize(dead_lettered_ids).selectExpr("*", "1")
    )
    return (
        Sequences.of(all_ids, [], ["order_id"])
        .measure(lost_so_far=running_sum("lost"))
        .where("lost = 0")
        .measure(before=lag_value("struct(order_id, lost_so_far)"))
        .rows.where("before.order_id + 1 < order_id")
        .selectExpr(
            "before.order_id + 1 AS gap_start",
            "order_id - 1 AS gap_end",
            "gap_end - gap_start + 1 AS missing_ids",
            "lost_so_far - before.lost_so_far AS dead_lettered_ids",
            "dead_lettered_ids = missing_ids AS explained",
        )
    )


def find_duplicate_submissions(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Find duplicate orders and link each to the first order in its chain.

    A duplicate follows an order with the same customer and amount by at most ``within_seconds``.
    """
    is_within_window = (
        f"{micros_between('before', 'ordered_at')} <= {within_seconds * 1_000_000}"
    )
    chain_start_expr = (
        f"IF({is_within_window}, NULL, struct(place, order_id, ordered_at))"
    )
    candidates = orders.select("order_id", "customer_id", "amount", "ordered_at")
    return (
        Sequences.of(candidates, ["customer_id", "amount"], ["ordered_at", "order_id"])
        .measure(place=position(), before=lag_value("ordered_at"))
        .measure(original=last_non_null(chain_start_expr))
        .rows.where("place > original.place")
        .selectExpr(
            "order_id",
            "customer_id",
            "amount",
            "original.order_id AS original_order_id",
            "place - original.place AS copy_no",
            f"{micros_between('original.ordered_at', 'ordered_at')} / 1e6 AS seconds_after",
        )
    )


def find_amount_outliers(
    orders: DataFrame, min_orders: int, mad_threshold: int
) -> DataFrame:
    """Find amounts over ``mad_threshold`` median absolute deviations from the customer's median."""
    key_cols = ["customer_id"]
    medians = exact_percentiles(orders, key_cols, "amount", median_amount=50)
    eligible_medians = materialize(
        medians.where(f"group_size >= {min_orders:d}").drop("group_size")
    )
    amounts = orders.select("order_id", "customer_id", "amount")
    deviation_expr = f"{abs_diff('amount', 'median_amount')} AS deviation"
    deviations = materialize(
        skew_safe_join(amounts, eligible_medians, key_cols).selectExpr(
            "*", deviation_expr
        )
    )
    median_deviations = exact_percentiles(
        deviations, key_cols, "deviation", median_deviation=50
    )
    return (
        skew_safe_join(
            deviations,
            materialize(median_deviations.where("median_deviation > 0")),
            key_cols,
        )
        .where(f"deviation > try_multiply(median_deviation, {mad_threshold:d})")
        .select(
            "order_id", "customer_id", "amount", "median_amount", "median_deviation"
        )
    )
