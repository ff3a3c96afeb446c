"""Load the product table. The latest row per id overwrites all values, even with a null price."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

from orderdock.functions.coerce import to_decimal
from orderdock.functions.days import timestamp_literal
from orderdock.functions.money import is_finite, to_price
from orderdock.operators.constraints import (
    violates_any_rule,
    require_primary_key,
    require_rules,
)
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import deduplicate_by_key, upsert
from orderdock.schemas import KEYS, PRICE, TABLES
from orderdock.sources.database import BATCH_SIZE, Database, DatabaseTable
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.seeds import read_seeds, write_seeds
from orderdock.sources.warehouse import Load, Warehouse

PRODUCTS = "products"
PRODUCT_KEY = KEYS[PRODUCTS]

FEED_ORDER = ["load_id", "feed_seq"]

# Manually entered prices stay strings until rounded, to avoid floating-point precision loss.
SEED_SCHEMA = "id bigint, title string, price string"

# Predicates that flag invalid input rows. Null and negative prices and empty titles are allowed.
PRODUCT_RULES = {
    "id_null": "id IS NULL",
    "title_null": "title IS NULL",
    "price_not_finite": f"NOT {is_finite('price')}",
    "price_overflow": f"{is_finite('price')} AND {to_price('price')} IS NULL",
}
IS_INVALID = violates_any_rule(PRODUCT_RULES)

_TEXT_PRICE_AS_DECIMAL = to_decimal("price", PRICE)
_TEXT_PRICE_AS_DOUBLE = "try_cast(price AS double)"
_TEXT_INPUT_RULES = PRODUCT_RULES | {
    "price_not_a_number": f"price != '' AND {_TEXT_PRICE_AS_DOUBLE} IS NULL",
    "price_not_finite": f"NOT {is_finite(_TEXT_PRICE_AS_DOUBLE)}",
    "price_overflow": f"{is_finite(_TEXT_PRICE_AS_DOUBLE)} AND {_TEXT_PRICE_AS_DECIMAL} IS NULL",
}

Correction = tuple[int, str, float | Decimal | None]


def create_products_table(load: Load) -> None:
    """Create an empty product table if it does not exist."""
    load.create_if_absent(PRODUCTS, TABLES[PRODUCTS], PRODUCT_KEY)


def filter_valid_loads(feed: DataFrame) -> DataFrame:
    """Return the feed with rounded prices, excluding every load that contains an invalid row.

    Validation runs before deduplication, so a later row cannot mask an invalid one.
    """
    rejected_loads = materialize(feed.where(IS_INVALID).select("load_id").distinct())
    return skew_safe_join(feed, rejected_loads, ["load_id"], "left_anti").selectExpr(
        *FEED_ORDER, "id", "title", f"{to_price('price')} AS price", "fetched_at"
    )


def get_latest_products(feed: DataFrame) -> DataFrame:
    """Return the latest row for each product id across all valid loads."""
    return deduplicate_by_key(filter_valid_loads(feed), PRODUCT_KEY, FEED_ORDER).drop(
        *FEED_ORDER
    )


def preview_product_upsert(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the result of upserting the feed into ``products``, without publishing it."""
    return upsert(products, filter_valid_loads(feed), PRODUCT_KEY, FEED_ORDER)


def refresh(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the feed's loads in order. Rejected loads are skipped without blocking later ones."""
    with scratch_scope(), warehouse.load() as load:
        create_products_table(load)
        load.upsert(PRODUCTS, get_latest_products(feed))


def ensure_database_table(database: Database) -> DatabaseTable:
    """Return the product table in a relational database, creating it if it does not exist."""
    table = DatabaseTable(
        database, PRODUCTS, TABLES[PRODUCTS], "id", nullable=["price"]
    )
    table.create_if_absent()
    return table


def refresh_in_database(
    database: Database,
    feed: DataFrame,
    run_time: datetime,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Like ``refresh``, but upsert into a database with ``fetched_at`` set to ``run_time``."""
    with scratch_scope():
        fetched_at_expr = f"{timestamp_literal(run_time)} AS fetched_at"
        latest_products = get_latest_products(feed).selectExpr(
            "id", "title", "price", fetched_at_expr
        )
        return load_into_database(database, latest_products, batch_size)


def load_into_database(
    database: Database, products: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Create the table if needed, upsert in one transaction, and return its rows and row count."""
    table = ensure_database_table(database)
    table.upsert(products, batch_size=batch_size)
    return list_with_row_count(table.read(), table.count())


def export_seeds(products: DataFrame, path: str) -> None:
    """Export products as seed files that ``seed`` can load into another warehouse."""
    write_seeds(products.select("id", "title", "price"), path)


def seed(warehouse: Warehouse, path: str, fetched_at: datetime) -> None:
    """Upsert CSV seed files. Seed rows are unordered, so duplicate ids raise an error."""
    seed_df = read_seeds(warehouse.spark, path, SEED_SCHEMA)
    require_primary_key(seed_df, PRODUCT_KEY)
    require_rules(seed_df, _TEXT_INPUT_RULES)
    _publish(warehouse, seed_df, fetched_at)


def apply_corrections(
    warehouse: Warehouse, corrections: Iterable[Correction], fetched_at: datetime
) -> None:
    """Atomically upsert (id, title, price) rows in order, without interpolating them into SQL."""
    schema = pa.schema(
        {
            "place": pa.int64(),
            "id": pa.int64(),
            "title": pa.string(),
            "price": pa.string(),
        }
    )
    records = [
        dict(
            place=index,
            id=id_,
            title=title,
            price=None if price is None else str(price),
        )
        for index, (id_, title, price) in enumerate(corrections)
    ]
    corrections_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(records, schema)
    )
    require_rules(corrections_df, _TEXT_INPUT_RULES)
    _publish(
        warehouse,
        deduplicate_by_key(corrections_df, PRODUCT_KEY, ["place"]),
        fetched_at,
    )


def list_with_row_count(products: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return products sorted by id, with the row count in a ``total_rows`` column."""
    row_count = products.count() if row_count is None else row_count
    return products.selectExpr("*", f"{row_count}L AS total_rows").orderBy("id")


def _publish(warehouse: Warehouse, products: DataFrame, fetched_at: datetime) -> None:
    price_expr = _TEXT_PRICE_AS_DECIMAL
    fetched_at_expr = timestamp_literal(fetched_at)
    with warehouse.load() as load:
        create_products_table(load)
        load.upsert(
            PRODUCTS,
            products.selectExpr(
                "id",
                "title",
                f"{price_expr} AS price",
                f"{fetched_at_expr} AS fetched_at",
            ),
        )
