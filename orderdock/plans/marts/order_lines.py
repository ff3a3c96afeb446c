"""Build the order line fact table from order messages and rank best-selling products."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions import coerce, json
from orderdock.functions.money import round_to_cents
from orderdock.operators.aggregate import aggregate
from orderdock.operators.asof import asof_join
from orderdock.operators.upsert import filter_matching_keys
from orderdock.operators.validation import Field, validate
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.records import validate_messages
from orderdock.sources.scratch import materialize

ORDER_LINE = (Field("product_id", coerce.to_integer), Field("qty", coerce.to_integer))


def extract_baskets(messages: DataFrame) -> DataFrame:
    """Return valid messages with a ``lines`` array, even an empty one. Supports streaming input.

    Most messages have no lines, so a payload is parsed only if it contains the field name or a
    Unicode escape that could encode part of it.
    """
    lines_expr = json.array_elements(json.member("record", "lines"))
    return (
        validate_messages(
            messages.where(r"contains(payload, 'lines') OR contains(payload, r'\u00')")
        )
        .where("is_valid")
        .selectExpr(
            "order_id",
            "message_id",
            "customer_id",
            "ordered_at",
            f"{lines_expr} AS lines",
        )
        .where("lines IS NOT NULL")
    )


def get_latest_baskets(baskets: DataFrame) -> DataFrame:
    """Return the latest basket for each order. A newer array fully replaces an older one."""
    value_cols = ", ".join(c for c in baskets.columns if c != "order_id")
    latest = aggregate(
        baskets, ["order_id"], basket=f"max_by(struct({value_cols}), message_id)"
    )
    return latest.select("order_id", "basket.*")


def explode_and_validate_lines(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one validated row per line, numbered from 1.

    A line is ``usable`` if it has a product ID and a positive quantity. An empty basket produces a
    single unusable row.
    """
    passthrough_cols = [c for c in baskets.columns if c != "lines"]
    exploded = baskets.selectExpr(
        *passthrough_cols, "posexplode_outer(lines) AS (pos, line)"
    )
    return validate(exploded, "line", ORDER_LINE).selectExpr(
        *passthrough_cols,
        "pos + 1 AS line_no",
        "product_id",
        "qty",
        "is_valid AND qty > 0 AS usable",
    )


def get_valid_lines(messages: DataFrame) -> DataFrame:
    """Return the valid lines from each order's latest basket."""
    return explode_and_validate_lines(
        get_latest_baskets(extract_baskets(messages))
    ).where("usable")


def build_line_fact(messages: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return each order's current lines, priced as of ``ordered_at``. Unknown prices are null."""
    columns = ["order_id", "line_no", "customer_id", "ordered_at", "product_id", "qty"]
    price_versions = price_history.where("NOT valid_from <=> valid_to").selectExpr(
        "id AS product_id", "valid_from", "price AS list_price"
    )
    lines, prices = run_concurrently(
        messages.sparkSession,
        partial(materialize, get_valid_lines(messages).selectExpr(*columns)),
        partial(materialize, price_versions),
    )
    priced_lines = asof_join(
        lines,
        prices,
        ["product_id"],
        "ordered_at",
        "valid_from",
        row_id=["order_id", "line_no"],
    )
    return priced_lines.selectExpr(
        "*", f"{round_to_cents('qty * list_price')} AS line_value"
    )


def rank_weekly_best_sellers(
    lines: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return each week's top products by units. Each task ranks locally before the shuffle."""
    sales = aggregate(
        lines,
        ["trunc(date(ordered_at), 'week') AS week_start", "product_id"],
        units="sum(qty)",
        order_count="count(DISTINCT order_id)",
        list_value=round_to_cents("coalesce(sum(line_value), 0)"),
    )
    sales = materialize(sales)
    rank_expr = (
        "row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_id)"
    )
    top_products = materialize(
        sales.selectExpr("*", f"{rank_expr} AS place").where(f"place <= {top_n:d}")
    )
    titles = filter_matching_keys(
        products.selectExpr("id AS product_id", "title"), top_products, ["product_id"]
    )
    return (
        top_products.join(
            aggregate(sales, ["week_start"], week_units="sum(units)"), "week_start"
        )
        .join(titles, "product_id", "left")
        .selectExpr(
            "week_start",
            "place",
            "product_id",
            "title",
            "units",
            "order_count",
            "list_value",
            "units / week_units AS unit_share",
        )
    )
