"""Audit reports and price history for product loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.constraints import find_violations
from orderdock.operators.sequence import (
    Sequences,
    lead_value,
    position,
    lag_value,
    running_sum,
)
from orderdock.operators.skew import skew_safe_join
from orderdock.plans.products.catalogue import (
    IS_INVALID,
    PRODUCT_RULES,
    filter_valid_loads,
)
from orderdock.sources.scratch import materialize


def build_load_report(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Report each load's commit status, insert and update counts, and resulting table row count.

    Loads are not replayed: a new product counts as an insert in its first committed load.
    """
    load_stats = materialize(
        aggregate(
            feed,
            ["load_id"],
            submitted_rows="count(*)",
            bad_rows=f"count_if({IS_INVALID})",
            ids="count(DISTINCT id)",
        )
    )
    rejected_loads = load_stats.where("bad_rows > 0").select("load_id")
    committed_rows = skew_safe_join(feed, rejected_loads, ["load_id"], "left_anti")
    inserts = aggregate(committed_rows, ["id"], load_id="min(load_id)").join(
        products, "id", "left_anti"
    )
    stats_with_inserts = load_stats.join(
        aggregate(inserts, ["load_id"], inserted="count(*)"), "load_id", "left"
    )
    return (
        Sequences.of(
            materialize(stats_with_inserts.fillna(0, ["inserted"])), [], ["load_id"]
        )
        .measure(inserted_so_far=running_sum("inserted"))
        .rows.selectExpr(
            "load_id",
            "submitted_rows",
            "bad_rows",
            "bad_rows = 0 AS committed",
            "inserted",
            "IF(committed, ids - inserted, 0) AS updated",
            f"{products.count()}L + inserted_so_far AS table_rows",
        )
    )


def build_violation_report(feed: DataFrame) -> DataFrame:
    """List each rule violation with its load's row count, flagging the load's first invalid row."""
    load_stats = aggregate(
        feed,
        ["load_id"],
        first_bad=f"min(feed_seq) FILTER (WHERE {IS_INVALID})",
        load_rows="count(*)",
    )
    rejected_loads = materialize(load_stats.where("first_bad IS NOT NULL"))
    return skew_safe_join(
        find_violations(feed, PRODUCT_RULES), rejected_loads, ["load_id"]
    ).selectExpr(
        "feed_seq",
        "rule",
        "load_id",
        "id",
        "feed_seq = first_bad AS aborts_load",
        "load_rows",
    )


def get_price_observations(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored and valid feed prices. A null ``feed_seq`` sorts stored rows first on ties."""
    stored_prices = products.selectExpr("id", "fetched_at", "NULL AS feed_seq", "price")
    return (
        filter_valid_loads(feed).selectExpr(*stored_prices.columns).union(stored_prices)
    )


def build_price_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per run of equal prices, valid until the next run."""
    observations = get_price_observations(products, feed)
    return (
        Sequences.of(observations, ["id"], ["fetched_at", "feed_seq"], sample_from=feed)
        .measure(before=lag_value("struct(price)"))
        .where("NOT before <=> struct(price)")
        .measure(version_no=position(), valid_to=lead_value("fetched_at"))
        .rows.selectExpr(
            "id",
            "version_no",
            "price",
            "before.price AS previous_price",
            "fetched_at AS valid_from",
            "valid_to",
        )
    )
