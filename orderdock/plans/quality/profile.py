"""Exact column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency for each column.

    All columns are profiled in a single scan, using one grouping set per column. An empty table
    still produces one row per column.
    """
    columns = df.columns
    column_index_cases = " ".join(
        f"WHEN grouping({c}) = 0 THEN {i}" for i, c in enumerate(columns)
    )
    value_counts = (
        df.groupingSets([[c] for c in columns], *columns)
        .agg(
            F.expr(f"CASE {column_index_cases} END AS _column"),
            F.expr("count(*) AS _copies"),
        )
        .selectExpr(
            "_column",
            "_copies",
            f"{' AND '.join(f'{c} IS NULL' for c in columns)} AS _null",
        )
    )
    profile_structs = ", ".join(
        f"""struct(
            '{table_name}' AS table_name,
            '{column}' AS column_name,
            coalesce(sum(IF(_column = 0, _copies, 0)), 0) AS row_count,
            coalesce(sum(IF(_column = {i} AND _null, _copies, 0)), 0) AS null_count,
            count_if(_column = {i} AND NOT _null) AS distinct_count,
            coalesce(max(IF(_column = {i} AND NOT _null, _copies, 0)), 0) AS top_count)"""
        for i, column in enumerate(columns)
    )
    return value_counts.selectExpr(f"inline(array({profile_structs}))").selectExpr(
        "*", "distinct_count = row_count AS is_key"
    )
