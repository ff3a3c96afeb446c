"""Grouped aggregation using SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(
    rows: DataFrame, group_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by SQL expressions and compute one named aggregate per keyword argument.

    Example: ``aggregate(orders, ["date(ordered_at) AS day"], revenue="sum(amount)")``.
    """
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return rows.groupBy(*map(F.expr, group_by)).agg(*agg_exprs)
