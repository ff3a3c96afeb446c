"""Fact, dimension and revenue report queries that run against a dataset directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderdock.operators.skew import repartition_small_input
from orderdock.plans.marts import (
    affinity,
    customers,
    order_lines,
    orders,
    publish,
    revenue,
    sessions,
)
from orderdock.plans.orders.backfill import Backfill
from orderdock.plans.orders.ingest import STAGING, ingest_day
from orderdock.plans.orders.queries import DEFAULT_DAY
from orderdock.plans.products.catalogue import preview_product_upsert
from orderdock.plans.products.queries import products_and_feed
from orderdock.plans.products.reports import build_price_history
from orderdock.sources.dataset import read_table, create_working_copy
from orderdock.sources.warehouse import Warehouse
from orderdock.streaming.events import get_distinct_valid_events


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table: cleaned orders, sequenced per customer."""
    staged_orders = read_table(spark, data_dir, STAGING)
    return orders.rebuild_order_fact(Warehouse.temporary(spark), staged_orders)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension for reporting: one row of order aggregates per customer."""
    staged_orders = read_table(spark, data_dir, STAGING)
    return customers.rebuild_customers(Warehouse.temporary(spark), staged_orders)


def refresh_customers_after_ingest(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Ingest ``day``, then refresh and return only the affected customers."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    customers.rebuild_customers(warehouse, warehouse.read(STAGING))
    scan = ingest_day(warehouse, read_table(spark, data_dir, "order_pages"), day)
    return customers.refresh_customers(
        warehouse, warehouse.read(STAGING), scan.submitted
    )


def fct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order line fact table, using the prices in effect at order time."""
    return Warehouse.temporary(spark).rebuild(
        "fct_order_lines", _build_line_fact(spark, data_dir)
    )


def top_products_by_week(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each week's top products by units sold, with unit share. Weeks start on Monday."""
    products = preview_product_upsert(*products_and_feed(spark, data_dir))
    return order_lines.rank_weekly_best_sellers(
        _build_line_fact(spark, data_dir), products, top_n
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Rank products bought together in at least ``min_orders`` baskets, for recommendations."""
    lines = order_lines.get_valid_lines(_read_payloads(spark, data_dir))
    return affinity.find_product_pairs(lines, min_orders)


def fct_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Publish storefront sessions with activity, purchase and conversion metrics."""
    events = get_distinct_valid_events(
        repartition_small_input(read_table(spark, data_dir, "events"))
    )
    return sessions.rebuild_session_fact(Warehouse.temporary(spark), events, gap)


def build_warehouse_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse, build its marts and return the resulting order overview."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    Backfill(warehouse, read_table(spark, data_dir, "order_pages")).run()
    publish.build_marts(warehouse)
    return publish.build_order_overview(warehouse.snapshot())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling seven-day and cumulative net revenue, with buyer counts."""
    return revenue.aggregate_by_day(read_table(spark, data_dir, STAGING))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over time for customer cohorts defined by first order month."""
    return revenue.aggregate_by_cohort(read_table(spark, data_dir, STAGING))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by region, nation and month, with subtotals and a grand total."""
    tables = ("orders", "customer", "nation", "region")
    return revenue.rollup_by_geography(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def _build_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = build_price_history(*products_and_feed(spark, data_dir))
    return order_lines.build_line_fact(_read_payloads(spark, data_dir), prices)


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "order_messages").select("message_id", "payload")
    )
