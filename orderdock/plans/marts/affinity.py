"""Market basket analysis: product co-occurrence, confidence and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, position
from orderdock.operators.skew import skew_safe_join
from orderdock.sources.scratch import materialize

# Larger baskets are split into blocks of this many products, with one row per pair of blocks.
BLOCK_PRODUCTS = 256


def find_product_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, in both directions.

    ``confidence`` is the fraction of a product's baskets that also contain the other product.
    ``lift`` is confidence divided by the fraction of all baskets that contain the other product.
    ``place`` ranks each product's pairs by co-occurrence count.

    Products below the minimum support (``min_orders``) are pruned before generating pairs, and
    identical baskets are expanded only once. Each task pre-aggregates pairs before the shuffle.
    """
    items = materialize(lines.select("order_id", "product_id").distinct())
    basket_count = items.select("order_id").distinct().count()
    product_counts = aggregate(items, ["product_id"], product_orders="count(*)")
    frequent_products = materialize(
        product_counts.where(f"product_orders >= {min_orders:d}")
    )

    pairs = _count_pairs(
        skew_safe_join(items, frequent_products, ["product_id"], "left_semi")
    )
    directed_pairs = materialize(
        pairs.where(f"pair_orders >= {min_orders:d}")
    ).selectExpr(
        "stack(2, a, b, b, a) AS (product_id, other_product_id)", "pair_orders"
    )
    other_products = frequent_products.toDF("other_product_id", "other_orders")
    enriched_pairs = skew_safe_join(
        skew_safe_join(directed_pairs, frequent_products, ["product_id"]),
        other_products,
        ["other_product_id"],
    )
    ranked = Sequences.of(
        materialize(enriched_pairs.selectExpr("*", "-pair_orders AS rarity")),
        ["product_id"],
        ["rarity", "other_product_id"],
    ).measure(place=position())
    return ranked.rows.selectExpr(
        *directed_pairs.columns,
        "product_orders",
        "other_orders",
        "pair_orders / product_orders AS confidence",
        f"double(pair_orders) * {basket_count} / (double(product_orders) * other_orders) AS lift",
        "place",
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count orders per product pair (a < b). Each collected list is bounded by its message size."""
    order_products = aggregate(
        items, ["order_id"], products="sort_array(collect_list(product_id))"
    )
    baskets = aggregate(
        order_products.where("size(products) > 1"), ["products"], orders="count(*)"
    )
    block_expr = f"slice(products, {{}}, {BLOCK_PRODUCTS})".format
    block_pairs = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(products), {BLOCK_PRODUCTS})) AS i"
        )
        .selectExpr("*", f"explode(sequence(i, size(products), {BLOCK_PRODUCTS})) AS j")
        .selectExpr(
            f"{block_expr('i')} AS lower", f"{block_expr('j')} AS upper", "orders"
        )
        .repartition("lower", "upper")
    )
    pairs = block_pairs.selectExpr("explode(lower) AS a", "upper", "orders").selectExpr(
        "a", "explode(upper) AS b", "orders"
    )
    return aggregate(pairs.where("a < b"), ["a", "b"], pair_orders="sum(orders)")
