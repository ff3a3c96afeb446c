"""Find the few rows with duplicate keys in a very large dataset of narrow numeric rows.

To reduce Spark's per-row overhead, rows are shuffled as packed arrays, one per hash bucket (the
``lot`` column). Keys that repeat within a task are flagged map-side. Only one row per key goes to
that key's bucket and the rest are salted across buckets, so hot keys don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderdock.llm.arrays import to_binary_array, flatten_bytes, mix64, run_start_mask
from orderdock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    rebatch_by_key,
)

Transform = Callable[[Batches], Iterator[Columns]]

# A task holds one bucket in memory at a time, so use several smaller buckets per task.
_BUCKETS_PER_TASK = 8
_MIN_BUCKETS = 1024

_BUCKETING_BATCH_ROWS = 2**18


def find_rows_with_duplicate_key(
    df: DataFrame,
    transform: Transform,
    schema: str,
    key: str,
    copies: str | None = None,
) -> DataFrame:
    """Return the rows of ``map_batches(df, transform, schema)`` whose ``key`` is not unique.

    All columns must be numeric and non-null, and the key must be a bigint. ``copies`` optionally
    names a column holding the number of occurrences each row represents.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dtype = np.dtype(
        [*((f.name, f.type.to_pandas_dtype()) for f in arrow_schema), ("_shared", bool)]
    )
    num_buckets = max(
        _MIN_BUCKETS, _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )

    def pack_into_buckets(batches: Batches) -> Iterator[Columns]:
        for rows in _concat_into_batches(transform(batches), row_dtype):
            rows["_shared"] = rows[copies] > 1 if copies else False
            yield _split_into_buckets(rows, key, num_buckets)

    def select_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "lot"):
            rows = flatten_bytes(batch["rows"])[0].view(row_dtype)
            _mark_duplicates(rows, key)
            duplicates = rows.compress(rows["_shared"])
            yield [
                np.ascontiguousarray(duplicates[name]) for name in arrow_schema.names
            ]

    bucketed_df = map_batches(df, pack_into_buckets, "lot int, rows binary")
    return map_batches(
        bucketed_df.repartition("lot").sortWithinPartitions("lot"),
        select_duplicates,
        schema,
    )


def _concat_into_batches(
    chunks: Iterator[Columns], row_dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for columns in chunks:
        rows = np.empty(len(columns[0]), row_dtype)
        for name, column in zip(row_dtype.names, columns):
            rows[name] = column
        buffer.append(rows.view(np.uint8))
        num_rows += len(rows)
        if num_rows >= _BUCKETING_BATCH_ROWS:
            yield np.concatenate(buffer).view(row_dtype)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer).view(row_dtype)


def _split_into_buckets(rows: np.ndarray, key: str, num_buckets: int) -> Columns:
    """Hash rows into buckets and return each non-empty bucket's ID and its rows as bytes."""
    duplicate_idx = _mark_duplicates(rows, key)
    bucket_ids = rows[key].astype(np.uint64)
    bucket_ids[duplicate_idx] += duplicate_idx.astype(np.uint64)
    bucket_ids = (mix64(bucket_ids) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(rows)) * rows.itemsize
    return bucket_ids[order[bucket_starts]], to_binary_array(
        rows.take(order).view(np.uint8), offsets
    )


def _mark_duplicates(rows: np.ndarray, key: str) -> np.ndarray:
    """Flag rows with duplicate keys in place and return the indices of all but one row per key."""
    keys = np.ascontiguousarray(rows[key])
    order = np.argsort(keys)
    repeat_idx = np.flatnonzero(~run_start_mask(keys[order]))
    rows["_shared"][order[repeat_idx]] = rows["_shared"][order[repeat_idx - 1]] = True
    return order[repeat_idx]
