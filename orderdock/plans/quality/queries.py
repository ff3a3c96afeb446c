"""Data quality tests and anomaly detection queries over a dataset directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderdock.plans.orders.recovery import revalidate_dead_letters
from orderdock.plans.quality import anomalies, data_tests
from orderdock.plans.quality.profile import profile_columns
from orderdock.sources.dataset import read_table
from orderdock.sources.warehouse import Warehouse

_TYPED_TABLES = ("stg_orders", "products", "order_changes")
_STAR_TABLES = ("orders", "lineitem", "customer", "part", "nation")


def data_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value, uniqueness, key and freshness tests on the typed tables and store failing rows."""
    tables = {name: read_table(spark, data_dir, name) for name in _TYPED_TABLES}
    return data_tests.run_data_tests(Warehouse.temporary(spark), tables)


def relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's referential integrity, counting null foreign keys and orphans."""
    tables = {name: read_table(spark, data_dir, name) for name in _STAR_TABLES}
    return data_tests.check_relationships(tables)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each typed table's columns: null count, distinct count and top value frequency."""
    profiles = (
        profile_columns(read_table(spark, data_dir, name), name)
        for name in _TYPED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order ids. Gaps not explained by rejected records may indicate data loss."""
    rejected = revalidate_dead_letters(read_table(spark, data_dir, "dead_letters"))
    return anomalies.find_id_gaps(read_table(spark, data_dir, "stg_orders"), rejected)


def double_submitted_orders(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate checkouts: same customer and amount, close in time, different ids."""
    return anomalies.find_duplicate_submissions(
        read_table(spark, data_dir, "stg_orders"), within_seconds
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, min_orders: int = 8, deviations: int = 10
) -> DataFrame:
    """Find amount outliers for manual review, per customer with at least ``min_orders`` orders."""
    staged_orders = read_table(spark, data_dir, "stg_orders")
    return anomalies.find_amount_outliers(staged_orders, min_orders, deviations)
