"""Run NumPy and Arrow code in Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextvars import Context
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderdock.operators.skew import MIN_SLICE_ROWS_KEY
from orderdock.sources.files import Folder
from orderdock.sources.scratch import materialize_result, scratch_folder

Kept = TypeVar("Kept")
Batches = Iterable[pa.RecordBatch]

# One array or list per column of the declared schema, in its order.
Columns = Sequence

# NumPy's temporaries take some thirty times the size of the text that they are made from.
BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# For jobs of many steps, wherever the session has no value of its own.
_STEP_SETTINGS = {
    # Each step ends in a stored table, after which its shuffle files are of no use.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A row here stands for a passage or a document, so even a few hundred are worth sharing out.
    MIN_SLICE_ROWS_KEY: "200",
}

_applications_with_package: set[str] = set()

# In a worker process: the function that its last task ran, and what that has asked to keep.
_kept: dict[str, dict] = {}


def run_steps(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a job of several stored steps, and keep nothing on disk but its result."""
    unset = [name for name in _STEP_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, _STEP_SETTINGS[name])
    try:
        return materialize_result(spark, build)
    finally:
        for name in unset:
            spark.conf.unset(name)


def map_batches(
    rows: DataFrame, transform: Callable[..., Iterator[Columns]], schema: str, **options
) -> DataFrame:
    """``mapInArrow`` with ``transform(batches, **options)``, which yields plain columns."""
    target = _prepare_arrow_job(rows.sparkSession, schema)

    def run(batches):
        _evict_stale_cache(transform)
        for columns in transform(_split_oversized_batches(batches), **options):
            yield _to_record_batch(columns, target)

    run.__name__ = transform.__name__
    return rows.mapInArrow(run, schema)


def batch_column(
    spark: SparkSession,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
) -> Column:
    """A struct column from ``compute(*arrays)``, which returns one value per row and field."""
    target = _prepare_arrow_job(spark, schema)

    def run(*arrays: pa.Array) -> pa.Array:
        _evict_stale_cache(compute)
        whole = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        parts = [
            _to_record_batch(compute(*part.columns), target)
            for part in _split_oversized_batches([whole])
        ]
        return pa.concat_batches(parts).to_struct_array()

    run.__name__ = compute.__name__
    # Otherwise Catalyst would copy the call into each filter on its result, and run both copies.
    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()(*inputs)


def get_worker_cached(build: Callable[..., Kept], *arguments: Hashable) -> Kept:
    """``build(*arguments)``, shared by a worker's tasks until it turns to other work."""
    (kept,) = _kept.values()
    if (build, arguments) not in kept:
        kept.clear()
        kept[build, arguments] = build(*arguments)
    return kept[build, arguments]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no key's rows are parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """How many tasks the session wants for a shuffle of the whole corpus."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def _evict_stale_cache(work: Callable) -> None:
    """Workers outlive a job, so what an earlier one has kept is given back."""
    if work.__qualname__ not in _kept:
        _kept.clear()
        _kept[work.__qualname__] = {}
        pa.default_memory_pool().release_unused()


def _split_oversized_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Halve batches until each is a single row or within ``BATCH_BYTES``."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
            half = batch.num_rows // 2
            yield from _split_oversized_batches([batch[:half], batch[half:]])
        elif batch.num_rows:
            yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_arrow_job(spark: SparkSession, schema: str) -> pa.Schema:
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES * 7 // 2))
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this package without having it installed."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context.applicationId in _applications_with_package or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    # An empty context has no scratch scope, so the folder lasts for executors that join later.
    folder = Folder(spark, Context().run(scratch_folder, spark, "code"))
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.create(name, content.getvalue())
    context.addPyFile(folder.path(name))
    _applications_with_package.add(context.applicationId)
