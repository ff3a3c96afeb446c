"""Entry points that run the streaming consumers against a dataset folder.

Each replays an entire input table as a stream in several chunks, stopping after each chunk and
restarting from the checkpoint, then returns the consumer's final published output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderdock.operators.skew import repartition_small_input
from orderdock.plans.changes.mirror import MIRROR, init_mirror
from orderdock.plans.orders.ingest import STAGING
from orderdock.sources.dataset import read_table, create_working_copy
from orderdock.sources.warehouse import Warehouse
from orderdock.streaming.change_mirror import ChangeMirror
from orderdock.streaming.events import EVENTS, EventSink
from orderdock.streaming.hourly_orders import HourlyOrders
from orderdock.streaming.landed_pages import RUN_STATES, LandedPages
from orderdock.streaming.order_ingest import OrderIngest
from orderdock.streaming.product_demand import ProductDemand
from orderdock.streaming.quarantine import LateMessageQuarantine
from orderdock.streaming.reject_rate import REJECT_RATES, RejectRate
from orderdock.streaming.replay import replay
from orderdock.streaming.unpaid_orders import UnpaidOrders


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire order topic and return the resulting staging table."""
    warehouse = create_working_copy(spark, data_dir, STAGING)
    replay(OrderIngest(warehouse), _read_messages(spark, data_dir))
    return warehouse.read(STAGING)


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all API responses and return each run's outcome or the page it is waiting for."""
    warehouse = Warehouse.temporary(spark)
    replay(
        LandedPages(warehouse),
        repartition_small_input(read_table(spark, data_dir, "order_pages")),
    )
    return warehouse.read(RUN_STATES)


def stream_events_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, valid storefront events to a table partitioned by day."""
    warehouse = Warehouse.temporary(spark)
    replay(EventSink(warehouse), read_table(spark, data_dir, "events"))
    return warehouse.read(EVENTS)


def stream_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source order table from the CDC stream, including tombstones."""
    warehouse = Warehouse.temporary(spark)
    init_mirror(warehouse, read_table(spark, data_dir, STAGING))
    replay(ChangeMirror(warehouse), read_table(spark, data_dir, "order_changes"))
    return warehouse.read(MIRROR)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, amount and late arrivals per order hour for the sales dashboard."""
    consumer = HourlyOrders(Warehouse.temporary(spark))
    replay(consumer, _read_messages(spark, data_dir))
    return consumer.totals()


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed health as the reject rate over a one-hour window sliding every 15 minutes."""
    warehouse = Warehouse.temporary(spark)
    replay(RejectRate(warehouse), _read_messages(spark, data_dir))
    return warehouse.read(REJECT_RATES)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for overdue payments that need support follow-up or were settled late."""
    consumer = UnpaidOrders(Warehouse.temporary(spark))
    replay(consumer, _read_messages(spark, data_dir))
    return consumer.alerts()


def stream_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units ordered per product, adjusted whenever an order's lines change."""
    consumer = ProductDemand(Warehouse.temporary(spark))
    replay(consumer, _read_messages(spark, data_dir))
    return consumer.demand(read_table(spark, data_dir, "products"))


def stream_late_message_quarantine(
    spark: SparkSession, data_dir: str, delay: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return hourly topic totals and quarantine counts. Windows close ``delay`` after they end."""
    consumer = LateMessageQuarantine(Warehouse.temporary(spark), delay)
    replay(
        consumer,
        _read_messages(spark, data_dir),
        in_order_of="unix_micros(received_at)",
    )
    return consumer.report()


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "order_messages"))
