"""Upserts implemented as an aggregation and a join.

Applying rows one by one in arrival order is equivalent to three set operations:
``deduplicate_by_key`` reduces the source to one row per key, ``preserve_insert_only_columns``
retains the values that only an insert may set, and ``upsert_rows`` merges the result into the
target. Partial aggregation reduces a hot key to one row per task before the first shuffle, and the
join keys are unique on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep_first: Sequence[str] = (),
    first_order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, with the ``keep_first`` columns taken from the earliest row.

    Nulls are treated as regular values, and rows that tie on ``order_by`` must be exact duplicates.
    For previously deduplicated rows, the ``first_order_by`` columns identify the first arrival.
    """
    columns = df.columns
    first_cols = [*first_order_by, *keep_first]
    value_cols = [c for c in columns if c not in (*key, *order_by, *first_cols)]
    agg_exprs = {"_last": f"max(struct({', '.join([*order_by, *value_cols])}))"}
    if first_cols:
        agg_exprs["_first"] = (
            f"min(struct({', '.join([*(first_order_by or order_by), *keep_first])}))"
        )
    return aggregate(df, key, **agg_exprs).selectExpr(
        *(
            c if c in key else f"_first.{c}" if c in first_cols else f"_last.{c}"
            for c in columns
        )
    )


def filter_matching_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows whose key appears in ``source``.

    If ``source`` is materialized, Spark knows its size. A small source is broadcast and the target
    is only scanned; a larger one needs a shuffle join, so its keys should be distinct.
    """
    return target.join(source.selectExpr(*key), list(key), "left_semi")


def with_stored_row(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct column holding the matching ``target`` row, or null if unmatched."""
    return source.join(
        target.selectExpr(*key, "struct(*) AS stored"), list(key), "left"
    )


def preserve_insert_only_columns(
    source: DataFrame, target: DataFrame, key: Sequence[str], insert_only: Sequence[str]
) -> DataFrame:
    """Return ``source`` with the target's ``insert_only`` values for existing keys.

    Adds an ``is_insert`` column that flags new keys.
    """
    return with_stored_row(
        source, target.selectExpr(*key, *insert_only), key
    ).selectExpr(
        *(
            f"IF(stored IS NULL, {c}, stored.{c}) AS {c}" if c in insert_only else c
            for c in source.columns
        ),
        "stored IS NULL AS is_insert",
    )


def upsert_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``, replacing rows with matching keys and inserting others."""
    columns = target.columns
    unchanged = target.join(source.selectExpr(*key), list(key), "left_anti")
    return unchanged.selectExpr(*columns).union(source.selectExpr(*columns))


def upsert_by_range(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert as in ``upsert_rows`` and range-partition the result by key, in a single shuffle."""
    columns = target.columns
    combined = target.selectExpr("*", "false AS _changed").union(
        source.selectExpr(*columns, "true")
    )
    has_key = " AND ".join(f"{c} IS NOT NULL" for c in key)
    is_replaced = f"{has_key} AND max(_changed) OVER (PARTITION BY {', '.join(key)})"
    return (
        combined.repartitionByRange(*key)
        .selectExpr("*", f"{is_replaced} AS _replaced")
        .where("_changed OR NOT _replaced")
        .selectExpr(*columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``source`` and merge it into ``target`` in one join, without writing anything."""
    columns = target.columns
    value_struct = f"struct({', '.join(c for c in columns if c not in key)})"
    deduplicated = deduplicate_by_key(source, key, order_by, insert_only)
    joined = target.selectExpr(*key, f"{value_struct} AS _old").join(
        deduplicated.selectExpr(*key, f"{value_struct} AS _new"), list(key), "full"
    )

    def build_merge_expr(column: str) -> str:
        preferred, fallback = (
            ("_old", "_new") if column in insert_only else ("_new", "_old")
        )
        return f"IF({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    return joined.selectExpr(*(c if c in key else build_merge_expr(c) for c in columns))
