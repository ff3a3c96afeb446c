"""Maintenance jobs that run against a working copy of a dataset directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdock.plans.maintenance.adhoc import run_sql
from orderdock.plans.maintenance.migrations import (
    STAGING_MIGRATIONS,
    migrate,
    schema_version,
)
from orderdock.plans.maintenance.sampling import sample_groups
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING
from orderdock.plans.products.catalogue import PRODUCTS
from orderdock.sources.dataset import read_table, create_working_copy
from orderdock.sources.warehouse import Warehouse

TABLE_OVERVIEW = """
    SELECT 'stg_orders' AS table_name, count(*) AS row_count, max(loaded_at) AS last_written
    FROM stg_orders
    UNION ALL
    SELECT 'products', count(*), max(fetched_at) FROM products
"""


def migrate_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the staging table in two runs: the column rename, then the remaining migrations."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    migrate(warehouse, STAGING, ORDER_KEY, STAGING_MIGRATIONS, up_to=1)
    migrate(warehouse, STAGING, ORDER_KEY, STAGING_MIGRATIONS)
    snapshot = warehouse.snapshot()
    version = schema_version(snapshot, STAGING)
    return snapshot.read(STAGING).selectExpr("*", f"{version} AS schema_version")


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = TABLE_OVERVIEW
) -> DataFrame:
    """Run SQL on the published order and product tables; by default, list them with row counts."""
    return run_sql(create_working_copy(spark, data_dir, STAGING, PRODUCTS), statement)


def seed_sample_orders(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Seed a development warehouse with all orders for a deterministic sample of customers."""
    sample = sample_groups(read_table(spark, data_dir, STAGING), "customer_id", share)
    return Warehouse.temporary(spark).rebuild(STAGING, sample, ORDER_KEY)
