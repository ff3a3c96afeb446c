"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderdock.session import is_local_mode
from orderdock.sources.files import NO_SUCCESS_FILE, Folder

_scoped_scratch_folders: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    shared_root = Folder(spark, _get_shared_root(spark))
    name = f"orderdock-{purpose}-{uuid4().hex}"
    shared_root.make(name)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        shared_root.remove_on_exit(name)
    else:
        scoped_folders.append((shared_root, name))
    return shared_root.path(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so long-running jobs don't accumulate them."""
    scoped_folders: list[tuple[Folder, str]] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for shared_root, name in scoped_folders:
            shared_root.remove(name)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``session`` if given.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and
    gives the planner size statistics for choosing between broadcast and shuffle joins.
    """
    spark = session or rows.sparkSession
    return _write_and_read_back(spark, rows, scratch_folder(spark, "table"))


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    output_dir = scratch_folder(spark, "table")
    with scratch_scope():
        return _write_and_read_back(spark, build_fn(), output_dir)


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, output_dir: str
) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).parquet(f"{output_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/rows")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderdock-"))
    return sc.getCheckpointDir()
