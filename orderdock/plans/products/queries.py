"""Product jobs and reports over a dataset directory. All writes go to a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions.days import utc_datetime
from orderdock.plans.products import catalogue, reports
from orderdock.plans.products.catalogue import PRODUCTS
from orderdock.sources.dataset import read_table, create_working_copy
from orderdock.sources.warehouse import Warehouse


def refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the published table, sorted by id, with its row count."""
    warehouse = create_working_copy(spark, data_dir, PRODUCTS)
    catalogue.refresh(warehouse, read_table(spark, data_dir, "product_feed"))
    return catalogue.list_with_row_count(warehouse.read(PRODUCTS))


def product_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserted, updated and invalid row counts for each product load."""
    return reports.build_load_report(*products_and_feed(spark, data_dir))


def product_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that cause their loads to be rejected, so they can be fixed."""
    return reports.build_violation_report(read_table(spark, data_dir, "product_feed"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's price history as SCD Type 2 versions with validity ranges."""
    history = reports.build_price_history(*products_and_feed(spark, data_dir))
    return Warehouse.temporary(spark).rebuild("product_price_history", history)


def products_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, PRODUCTS), read_table(
        spark, data_dir, "product_feed"
    )
