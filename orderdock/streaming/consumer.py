"""Base class for streaming consumers, which commit each micro-batch as one atomic load."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Load, Warehouse

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Consumer(ABC):
    """Incrementally merges a stream into warehouse tables.

    Spark replays a batch if the query stops after the load but before the checkpoint. ``apply``
    must therefore be idempotent: it must check the stored tables and make no changes for rows that
    were already processed. This also makes redelivered messages safe.
    """

    # Name of the checkpoint folder.
    name: str

    # The input table that defines the stream's schema.
    reads: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def create_tables(self, load: Load) -> None:
        """Create the consumer's tables if they don't exist."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated groups."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a prepared micro-batch to one row per key, unless ``prepare`` already has."""
        return batch

    @abstractmethod
    def apply(self, load: Load, batch: DataFrame) -> None:
        """Merge a micro-batch returned by ``condense`` into the tables."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions. Spark fixes the value in
        the checkpoint on the first start, so size it for the largest expected batches.
        """
        spark = self.warehouse.spark
        with self.warehouse.load() as load:
            self.create_tables(load)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.warehouse.path(f"_streams/{self.name}"))
        )
        # Keep streaming state on disk in RocksDB, not on the heap, with changelog checkpointing.
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load a prepared micro-batch, materializing it first so joins have size statistics."""
        with scratch_scope(), self.warehouse.load() as load:
            self.apply(load, materialize(self.condense(batch), self.warehouse.spark))


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. Streaming queries keep the copy taken at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
