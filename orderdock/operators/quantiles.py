"""Exact percentiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, running_sum, total


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return distinct non-null values per group with ``copies``, ``last_rank`` and ``group_size``.

    Ranks are 1-based, follow ascending value order and include duplicates.
    """
    non_null_df = df.where(f"{value_col} IS NOT NULL")
    counts = aggregate(non_null_df, [*keys, value_col], copies="count(*)")
    sequences = Sequences.of(counts, keys, [value_col], sample_from=non_null_df)
    return sequences.measure(
        last_rank=running_sum("copies"), group_size=total("copies")
    ).rows


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, /, **percentiles: int
) -> DataFrame:
    """Return ``group_size`` and the requested nearest-rank percentiles for each group.

    Each percentile is the value at rank ceil(percent * n / 100). Nulls are ignored, and groups
    containing only nulls are omitted.
    """
    agg_exprs = {
        name: f"min({value_col}) FILTER (WHERE last_rank * 100 >= group_size * {percent})"
        for name, percent in percentiles.items()
    }
    return aggregate(
        rank_distinct_values(df, keys, value_col),
        keys,
        group_size="max(group_size)",
        **agg_exprs,
    )
