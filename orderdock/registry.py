"""Registry of built-in queries and streaming consumers, with reference SQL for some queries."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderdock.streaming.change_mirror import ChangeMirror
from orderdock.streaming.events import EventSink
from orderdock.streaming.hourly_orders import HourlyOrders
from orderdock.streaming.landed_pages import LandedPages
from orderdock.streaming.order_ingest import OrderIngest
from orderdock.streaming.product_demand import ProductDemand
from orderdock.streaming.quarantine import LateMessageQuarantine
from orderdock.streaming.reject_rate import RejectRate
from orderdock.streaming.unpaid_orders import UnpaidOrders

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "orderdock.plans.orders.queries",
    "orderdock.plans.orders.steps",
    "orderdock.plans.products.queries",
    "orderdock.plans.changes.queries",
    "orderdock.plans.marts.queries",
    "orderdock.plans.quality.queries",
    "orderdock.plans.maintenance.queries",
    "orderdock.plans.estimates.queries",
    "orderdock.plans.models.queries",
    "orderdock.streaming.queries",
)

CONSUMERS = {
    consumer.name: consumer
    for consumer in (
        ChangeMirror,
        EventSink,
        HourlyOrders,
        LandedPages,
        LateMessageQuarantine,
        OrderIngest,
        ProductDemand,
        RejectRate,
        UnpaidOrders,
    )
}


def discover_queries(modules: tuple[str, ...] = QUERY_MODULES) -> dict[str, Query]:
    """Collect the public functions defined in ``modules`` that return a DataFrame, by name."""
    return {
        name: member
        for module in map(importlib.import_module, modules)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and member.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }


def read_spec_sql(query: Query) -> str | None:
    """Read the DuckDB SQL from ``<query name>.sql`` next to the query's module, if it exists."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
