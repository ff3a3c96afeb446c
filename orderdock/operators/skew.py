"""Partitioning and data skew helpers: use all cores and spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderdock.operators.aggregate import aggregate

# Config key for the approximate row count below which a key is never split.
MIN_SLICE_ROWS_KEY = "spark.orderdock.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Together these cap the sample size, and therefore the number of hot keys and split points.
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20

_SLICES_PER_PARTITION = 2
_SAMPLE_SEED = 1

# Default Parquet row group size. A row group is the smallest part of a file that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether ``rows`` has too few input files and row groups to use every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        _estimated_bytes(rows) < cores * _ROW_GROUP_BYTES
        and 0 < len(rows.inputFiles()) < cores
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if is_underpartitioned(rows) else rows


def limit_scan_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a scan so that its task count scales with cluster size rather than data size.

    A single task merges all per-task sketches, so their number must stay bounded.
    """
    return rows.coalesce(_slice_count(rows.sparkSession))


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a materialized ``lookup`` table with few rows per key.

    Spark broadcasts ``lookup`` if its size is within the session's broadcast threshold. Otherwise,
    hot-key rows are salted by source partition ID and the matching lookup rows are replicated once
    per salt. ``how`` must be a join type that drops unmatched lookup rows.

    ``rows`` is counted and sampled. If it is expensive to compute, pass a materialized table with a
    similar key distribution as ``sample_from``.
    """
    sample_source = rows if sample_from is None else sample_from
    hashes, num_salts = (
        ([], 1) if fits_broadcast(lookup) else _find_hot_keys(sample_source, key)
    )
    if not hashes:
        return rows.join(lookup, list(key), how)
    is_hot = is_hot_key(key, hashes)
    salted = rows.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def sample_for_skew(
    rows: DataFrame, min_rows: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a bounded sample and the number of sampled rows that represent one slice.

    A slice is the target row count for one task. Returns None if the whole table fits in one.
    """
    spark = rows.sparkSession
    if min_rows is None:
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS)))
    num_slices = _slice_count(spark)
    row_count = rows.count()
    rows_per_slice = max(-(-row_count // num_slices), min_rows)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return (
        rows.sample(samples_per_slice / rows_per_slice, _SAMPLE_SEED),
        samples_per_slice,
    )


def key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})" if key else "0L"


def is_hot_key(key: Sequence[str], hashes: Sequence[int]) -> str:
    """Build a SQL predicate that matches hot keys by hash.

    A hash collision only causes a regular key to be treated as hot, which doesn't affect results.
    """
    return f"{key_hash(key)} IN ({', '.join(f'{h}L' for h in hashes)})"


def _slice_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(partitions * _SLICES_PER_PARTITION, _MAX_SLICES)


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> tuple[list[int], int]:
    """Return the hashes of keys that exceed one slice, and the salt count the largest needs."""
    sample_result = sample_for_skew(rows.selectExpr(f"{key_hash(key)} AS key_hash"))
    if sample_result is None:
        return [], 1
    sample, samples_per_slice = sample_result
    hot_keys = (
        aggregate(sample, ["key_hash"], n="count(*)")
        .where(f"n > {samples_per_slice}")
        .collect()
    )
    return [row.key_hash for row in hot_keys], max(
        (row.n // samples_per_slice + 1 for row in hot_keys), default=1
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
