"""Deterministic, hash-based sampling of whole groups of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sample_groups(
    df: DataFrame, group_col: str, fraction: float, seed: int = 1
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the groups.

    Groups are selected by a hash of their key, so sampling needs no shuffle and is independent of
    other rows. With the same seed, a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, got {fraction}")
    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}L, {group_col}), 11)"
    return df.where(f"{hash_expr} < {round(fraction * 2**53)}L")
