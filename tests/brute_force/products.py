"""Reference implementations of the product jobs, applying loads as sequential transactions."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from tests.support import at, group_by, select_fields

CONSTRAINT_RULES = ("id_null", "title_null", "price_not_finite", "price_overflow")


def round_price(price):
    """Round a price to cents, or return None if it is null, non-finite or out of range."""
    if price is None or not math.isfinite(price) or abs(price) > 10**9:
        return None
    rounded = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def broken_rules(row):
    price = row["price"]
    is_null_or_finite = price is None or math.isfinite(price)
    overflows = is_null_or_finite and price is not None and round_price(price) is None
    flags = (row["id"] is None, row["title"] is None, not is_null_or_finite, overflows)
    return [rule for rule, failed in zip(CONSTRAINT_RULES, flags) if failed]


def committed(data):
    for _, load_rows in sorted(group_by(data["product_feed"], "load_id").items()):
        if not any(map(broken_rules, load_rows)):
            for row in sorted(load_rows, key=lambda row: row["feed_seq"]):
                yield {**row, "price": round_price(row["price"])}


def upsert_products(data):
    rows = [*data["products"], *committed(data)]
    return list(
        {
            r["id"]: select_fields(r, "id", "title", "price", "fetched_at")
            for r in rows
        }.values()
    )


batched_db_sink = table_scan = upsert_products


def refresh_products_in_database(data):
    table = upsert_products(data)
    loaded_ids = {row["id"] for row in committed(data)}
    for row in table:
        fetched_at = at("2026-03-30") if row["id"] in loaded_ids else row["fetched_at"]
        yield {
            **row,
            "fetched_at": fetched_at,
            "previous_rows": len(table),
            "total_rows": len(table),
        }


def table_constraints(data):
    for rule in CONSTRAINT_RULES:
        invalid_rows = [
            row for row in data["product_feed"] if rule in broken_rules(row)
        ]
        yield {
            "rule": rule,
            "bad_rows": len(invalid_rows),
            "refused_loads": len(group_by(invalid_rows, "load_id")),
        }


def price_to_decimal(data):
    for row in data["product_feed"]:
        prices = {
            "fetched_price": row["price"],
            "stored_price": round_price(row["price"]),
        }
        yield {
            **row,
            **prices,
            "fits": not any("price" in rule for rule in broken_rules(row)),
        }


def order_by_key(data):
    return data["products"]


def bound_values_source(data):
    return [row for row in data["products"] if (row["price"] or 0) > 0]
