"""As-of join: match each row to the version of its key that was effective at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderdock.operators.sequence import Sequences, last_non_null


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    at: str,
    valid_from: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Add the value columns of the key's latest version with ``valid_from <= at``, or nulls.

    ``row_id`` must identify a row, and ``valid_from`` must be unique per key. Rows and versions are
    unioned into one timeline and the versions are forward-filled, so a key that is skewed on both
    sides costs O(n + m) rather than the O(n * m) of a range join.
    """
    value_cols = [c for c in versions.columns if c not in (*key, valid_from)]
    version_starts = versions.selectExpr(
        *key,
        f"{valid_from} AS {at}",
        "false AS _is_row",
        f"struct({', '.join(value_cols)}) AS _version",
    )
    timeline = df.selectExpr("*", "true AS _is_row").unionByName(
        version_starts.dropna(subset=[*key, at]), allowMissingColumns=True
    )
    return (
        Sequences.of(timeline, key, [at, "_is_row", *row_id])
        .measure(_in_force=last_non_null("_version"))
        .rows.where("_is_row")
        .selectExpr(*df.columns, *(f"_in_force.{c}" for c in value_cols))
    )
