"""Approximate queries that run against a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderdock.plans.estimates import sketches
from orderdock.sources.dataset import read_table
from orderdock.sources.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active customers over trailing N-day windows; stored sketches avoid a rescan."""
    daily_sketches = sketches.daily_buyer_sketches(
        read_table(spark, data_dir, "stg_orders")
    )
    stored_sketches = Warehouse.temporary(spark).rebuild(
        "daily_buyer_sketches", daily_sketches, ["order_day"]
    )
    return sketches.estimate_active_buyers(stored_sketches, spans)


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate monthly and overall amount percentiles. A jump suggests a unit or currency error."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "stg_orders"), percents
    )


def approx_hot_message_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find message keys with at least ``min_share`` of the traffic, which cause partition skew."""
    messages = read_table(spark, data_dir, "order_messages")
    hot_keys = sketches.find_hot_keys(messages, "customer_key", min_share)
    return hot_keys.withColumnRenamed("estimated_rows", "messages")
