"""Estimate distinct buyers, amount quantiles and hot keys within documented error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderdock.functions.days import start_of_month
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, running_sum
from orderdock.operators.skew import limit_scan_partitions, skew_safe_join
from orderdock.sources.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB a day, and a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch with M counters has a maximum error of 3.5 / M of the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the exact order count and a HyperLogLog sketch of customer IDs per order day."""
    return aggregate(
        limit_scan_partitions(orders),
        ["date(ordered_at) AS order_day"],
        order_count="count(*)",
        buyers=f"hll_sketch_agg(customer_id, {HLL_LOG_REGISTERS})",
    )


def estimate_active_buyers(
    daily_sketches: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Count orders and estimate distinct customers in N-day windows ending on each order day."""
    exploded = daily_sketches.selectExpr(
        "*", f"explode(array({', '.join(map(str, spans))})) AS span_days"
    )
    exploded = exploded.selectExpr("*", "explode(sequence(0, span_days - 1)) AS age")
    merged = aggregate(
        exploded,
        ["date_add(order_day, age) AS order_day", "span_days"],
        order_count="sum(order_count)",
        customers="hll_sketch_estimate(hll_union_agg(buyers))",
        has_orders="min(age) = 0",
    )
    return merged.where("has_orders").drop("has_orders")


def estimate_amount_quantiles(orders: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate amount percentiles per month and overall ('(all)'), returning actual input values.

    Spark's sketch uses doubles, which cannot represent 38 digits of precision. A second pass maps
    each estimate back to an exact amount, selecting by rank when several cast to the same double.
    """
    periods_expr = (
        f"array(date_format({start_of_month('ordered_at')}, 'yyyy-MM'), '(all)')"
    )
    amounts = orders.selectExpr(
        f"explode({periods_expr}) AS period", "amount", "double(amount) AS rough"
    )
    probabilities = ", ".join(f"{percent / 100}D" for percent in percents)
    estimates = aggregate(
        limit_scan_partitions(amounts),
        ["period"],
        order_count="count(*)",
        estimates=f"percentile_approx(rough, array({probabilities}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "period",
        "order_count",
        f"inline(arrays_zip(array({', '.join(map(str, percents))}), estimates)) "
        "AS (percent, estimate)",
    )

    # Amounts below the estimate are counted in a single row with a null amount, which sorts first.
    group_cols = ["period", "percent", "order_count"]
    up_to_estimate = skew_safe_join(amounts, materialize(estimates), ["period"]).where(
        "rough <= estimate"
    )
    candidates = aggregate(
        up_to_estimate,
        [*group_cols, "IF(rough = estimate, amount, NULL) AS amount"],
        copies="count(*)",
    )
    sorted_candidates = Sequences.of(materialize(candidates), group_cols, ["amount"])
    ranked = sorted_candidates.measure(rank=running_sum("copies"))
    amount_at_rank = "min(amount) FILTER (WHERE rank * 100 >= order_count * percent)"
    return aggregate(
        ranked.rows, group_cols, amount=f"coalesce({amount_at_rank}, max(amount))"
    )


def find_hot_keys(df: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return all non-null keys with at least ``min_share`` of the rows, and none below half that.

    The sketch is sized for an error of ``min_share / 4``, and the threshold is set midway between
    the two bounds.
    """
    num_counters = int(4 * _FREQUENT_ITEMS_ERROR / min_share) + 1
    num_candidates = int(2 / min_share) + 1
    sketch = limit_scan_partitions(df.where(f"{key_col} IS NOT NULL")).selectExpr(
        f"approx_top_k({key_col}, {num_candidates}, {num_counters}) AS top",
        "count(*) AS keyed_rows",
    )
    return sketch.selectExpr(
        f"inline(top) AS ({key_col}, estimated_rows)", "keyed_rows"
    ).where(f"estimated_rows >= {0.75 * min_share}D * keyed_rows")
