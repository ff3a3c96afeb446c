"""Build range predicates from a batch's keys so Parquet scans can skip row groups and pages."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate

MAX_RANGES = 128

# Rows per Parquet page. A smaller gap skips no pages but still adds a comparison per row read.
_MIN_GAP = 20_000

# Buckets per doubling of the distance from the median key. Caps the total at about 8,000.
_CELLS_PER_OCTAVE = 64


def near_keys(wanted: DataFrame, column: str) -> str:
    """Build a SQL predicate matching every key in ``wanted`` and, for integer keys, few others.

    A batch is mostly recent keys with a few outliers. Keys are therefore grouped into buckets that
    widen with the distance from the median, and the ranges are split at the largest gaps between
    buckets.
    """
    if dict(wanted.dtypes)[column] not in ("int", "bigint"):
        return "true"
    keys = wanted.selectExpr(f"{column} AS key").dropna()
    median = keys.selectExpr("percentile_approx(double(key), 0.5, 100)").scalar()
    bucket_expr = f"signum(key - median) * ceil({_CELLS_PER_OCTAVE} * log2(1 + abs(key - median)))"
    bucket_bounds = aggregate(
        keys.withColumn("median", median),
        [bucket_expr],
        low="min(key)",
        high="max(key)",
    )
    buckets = sorted((row.low, row.high) for row in bucket_bounds.collect())
    if not buckets:
        return "false"

    gaps = [
        (high, low)
        for (_, high), (low, _) in pairwise(buckets)
        if low - high > _MIN_GAP
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        buckets[0][0],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        buckets[-1][1],
    ]
    return " OR ".join(
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
