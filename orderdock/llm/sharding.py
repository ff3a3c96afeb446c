"""Shard a corpus along a Hilbert curve over its metadata, using only built-in Spark functions.

Each dimension is quantized into equal-frequency bins. Documents are sorted by the Hilbert index of
their grid cell, then split into shards and files. The curve preserves locality, so each file covers
a narrow range of *every* dimension, and a filter on any of them can skip most files using Parquet
statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdock.llm.corpus import deduplicate_documents
from orderdock.llm.ranges import MAX_RANGES, RangeBoundaries
from orderdock.llm.tasks import get_shuffle_partitions
from orderdock.parallel import run_concurrently

# Row size in bytes: the UTF-8 length of the text plus 8 for the ID.
ROW_SIZE_EXPR = "coalesce(octet_length(text), 0) + 8L"

_WEIGHTS = {"rows": "1", "bytes": ROW_SIZE_EXPR}

# Sorted runs are hash-partitioned; extra partitions make collisions less likely.
_PARTITIONS_PER_RUN = 2


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    dimensions: Sequence[str],
    balance: str = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Write ``docs`` to the new directory ``path``, partitioned by shard, and read them back."""
    sharded_df = assign_hilbert_shards(docs, num_shards, dimensions, balance, bits)
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def assign_hilbert_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str],
    balance: str = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` and ``slot`` (zero-based position in the shard).

    With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard's
    size is within one document of the mean. ``dimensions`` are columns of any orderable type, each
    quantized into ``2 ** bits`` bins with nulls first. Ties within a cell are broken by ``doc_id``,
    so even a heavily skewed value is spread across shards and tasks. The text is shuffled once.
    If there are fewer documents than shards, some shards are empty.
    """
    if balance not in _WEIGHTS or num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a balance of rows or bytes, a shard, and 1 to 63 bits in all"
        )
    spark = docs.sparkSession
    docs = deduplicate_documents(docs.drop("curve", "shard", "slot"))
    coords = run_concurrently(
        spark, *(partial(_quantize_dimension, docs, name, bits) for name in dimensions)
    )
    docs = docs.withColumn("curve", hilbert_index(coords, bits))

    # Split each shard into sorted runs, one per task and output file.
    runs_per_shard = max(
        1, min(get_shuffle_partitions(spark), MAX_RANGES) // num_shards
    )
    runs = RangeBoundaries.of(
        docs, ["curve", "doc_id"], num_shards * runs_per_shard, _WEIGHTS[balance]
    )
    run = runs.find(F.struct("curve", "doc_id"))
    shard = (run["number"] / runs_per_shard).cast("int")
    first_run = runs.at_or_after(shard * runs_per_shard)
    # Until the rows are numbered, ``slot`` holds the run's starting slot and identifies the run.
    row_number_expr = (
        "row_number() OVER (PARTITION BY shard, slot ORDER BY curve, doc_id)"
    )
    return (
        docs.withColumns(
            {"shard": shard, "slot": run["rows_before"] - first_run["rows_before"]}
        )
        .repartition(_PARTITIONS_PER_RUN * num_shards * runs_per_shard, "shard", "slot")
        .withColumn("slot", F.expr(f"slot - 1 + {row_number_expr}"))
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max values, for shard pruning."""
    bound_cols = (
        F.struct(*(agg_fn(name).alias(name) for name in dimensions)).alias(label)
        for label, agg_fn in (("least", F.min), ("greatest", F.max))
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bound_cols)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point with ``bits``-bit coordinates (Skilling, 2004).

    Starting from the most significant bit, each axis reflects or swaps the lower bits to match the
    orientation of its sub-cube. Interleaving the resulting bits gives the Gray code of the index.
    """
    steps = F.array(
        *(
            F.expr(f"struct({1 << level}L AS bit, {axis} AS axis)")
            for level in reversed(range(bits))
            for axis in range(len(coords))
        )
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def orient(point: Column, step: Column) -> Column:
        lower_bits = step["bit"] - 1
        differing_bits = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(lower_bits)

        def get_xor_mask(axis: Column) -> Column:
            reflect_mask = F.when(axis == 0, lower_bits).otherwise(0)
            swap_mask = F.when(
                (axis == 0) | (axis == step["axis"]), differing_bits
            ).otherwise(0)
            return F.when(is_bit_set(point, step), reflect_mask).otherwise(swap_mask)

        return F.transform(
            point, lambda value, axis: value.bitwiseXOR(get_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + index.bitwiseAND(1).bitwiseXOR(
                is_bit_set(point, step).cast("bigint")
            )

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    return F.aggregate(
        steps, F.array(*coords).cast("array<bigint>"), orient, decode_gray_code
    )


def _quantize_dimension(docs: DataFrame, dimension: str, bits: int) -> Column:
    value = F.col(dimension).alias("value")
    counts_df = docs.select(value).groupBy("value").count()
    return RangeBoundaries.of(counts_df, ["value"], 2**bits, "count").find(
        F.struct(value)
    )["number"]
