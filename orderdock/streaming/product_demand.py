"""Streaming aggregation of units ordered per product."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.money import round_to_cents
from orderdock.operators.aggregate import aggregate
from orderdock.operators.upsert import with_stored_row
from orderdock.parallel import run_concurrently
from orderdock.plans.marts import order_lines
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load
from orderdock.streaming.consumer import Consumer

PRODUCT_DEMAND = "product_demand"

# The latest basket seen for each order, stored as units per product.
COUNTED_BASKETS = "demand_counted_baskets"

_KEY = ["order_id"]


class ProductDemand(Consumer):
    """Aggregates each order's latest basket, retracting the units of any basket it supersedes."""

    name = "product-demand"
    reads = "order_messages"

    def create_tables(self, load: Load) -> None:
        items_type = "array<struct<product_id:bigint,units:bigint>>"
        load.create_if_absent(
            COUNTED_BASKETS,
            f"order_id bigint, message_id bigint, items {items_type}",
            _KEY,
        )
        demand_schema = "product_id bigint, units bigint, order_count bigint"
        load.create_if_absent(PRODUCT_DEMAND, demand_schema, ["product_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return order_lines.extract_baskets(stream).select(
            "order_id", "message_id", "lines"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Collect each order's latest basket into ``items``, an array bounded by message size."""
        lines = order_lines.explode_and_validate_lines(
            order_lines.get_latest_baskets(batch)
        )
        message_key = ["order_id", "message_id"]
        units = aggregate(
            lines,
            [*message_key, "usable", "product_id"],
            units="sum(IF(usable, qty, 0))",
        )
        return aggregate(
            units,
            message_key,
            items="collect_list(struct(product_id, units)) FILTER (WHERE usable)",
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        joined = with_stored_row(
            batch, load.read_matching(COUNTED_BASKETS, batch), _KEY
        )
        updates = materialize(
            joined.where("stored IS NULL OR message_id > stored.message_id")
        )
        additions = updates.selectExpr("inline(items)", "1 AS order_count")
        previous_items = updates.selectExpr("inline(stored.items)")
        retractions = previous_items.selectExpr("product_id", "-units", "-1")
        run_concurrently(
            load.spark,
            partial(load.upsert, COUNTED_BASKETS, updates),
            partial(load.add, PRODUCT_DEMAND, additions.union(retractions)),
        )

    def demand(self, products: DataFrame) -> DataFrame:
        """Return demand per ordered product, with its catalogue title and price where available."""
        catalogue = products.selectExpr("id AS product_id", "title", "price")
        totals = self.warehouse.read(PRODUCT_DEMAND).where("order_count > 0")
        return totals.join(catalogue, "product_id", "left").selectExpr(
            *catalogue.columns,
            "units",
            "order_count",
            f"{round_to_cents('units * price')} AS list_value",
        )
