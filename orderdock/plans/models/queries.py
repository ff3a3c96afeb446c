"""Run the models against a dataset directory. Predictions are evaluated on held-out orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions.days import utc_datetime
from orderdock.plans.models import cancellation, repeat_purchase, segments, volume
from orderdock.sources.dataset import read_table
from orderdock.sources.scratch import scratch_folder


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc_datetime(2026, 2, 1)
) -> DataFrame:
    """Train and save the four-week repeat purchase model, then score customers."""
    orders = read_table(spark, data_dir, "stg_orders")
    path = _model_path(spark)
    repeat_purchase.train(orders, cutoff, path)
    return repeat_purchase.score(orders, cutoff, path)


def order_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc_datetime(2026, 2, 1)
) -> DataFrame:
    """Train and save the cancellation model, then score orders at or after ``cutoff``."""
    orders = read_table(spark, data_dir, "stg_orders")
    path = _model_path(spark)
    cancellation.train(orders, cutoff, path)
    return cancellation.score(orders, cutoff, path)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    today: str = "2026-03-01",
    segment_count: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    orders = read_table(spark, data_dir, "stg_orders")
    return segments.segment_customers(orders, today, segment_count)


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = utc_datetime(2026, 2, 15),
    weeks: int = 2,
) -> DataFrame:
    """Forecast hourly order volume in the weeks after ``cutoff`` for ingest capacity planning."""
    return volume.forecast(read_table(spark, data_dir, "stg_orders"), cutoff, weeks)


def _model_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'model')}/model"
