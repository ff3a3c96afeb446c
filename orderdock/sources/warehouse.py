"""Parquet tables with atomic loads, following the write-audit-publish pattern.

Each load writes to new folders that are not yet visible to readers. Publishing atomically renames a
small, versioned manifest into place. The manifest lists every table's folders along with job state,
such as the last applied log position. Readers use the latest manifest, so they never see a partial
load, and a job's progress is always consistent with its tables.

Upserts are merge-on-read: only changed rows are written, and readers merge them with the base data.
Updates are compacted into the base once they grow large relative to it. The base is sorted by key,
so a load reads only the Parquet row groups and pages that cover its keys.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderdock.operators.aggregate import aggregate
from orderdock.operators.key_ranges import near_keys
from orderdock.operators.skew import fits_broadcast
from orderdock.operators.upsert import (
    deduplicate_by_key,
    filter_matching_keys,
    upsert_rows,
    upsert_by_range,
)
from orderdock.session import configure
from orderdock.sources.files import NO_SUCCESS_FILE, Folder
from orderdock.sources.scratch import scratch_folder

# Update folders are merged into one when a table has this many.
MAX_UPDATE_FOLDERS = 8
# Updates that reach this fraction of the base size are compacted into the base instead. This is
# immediate if they are too large to broadcast, as every full read would have to shuffle the base.
MAX_UPDATE_SHARE = 0.2

# The version and write index that prefix a folder name, combined into a bigint for cheap sorting.
_WRITE_ORDER = "bigint(replace(substring_index(written, '-', 2), '-'))"


class LoadConflict(RuntimeError):
    """A concurrent load modified one of this load's tables first. Nothing was published."""


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in the manifest. ``columns`` maps column names to data types."""

    columns: dict[str, str]
    key: list[str]
    partition_by: list[str]
    base: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    state: dict[str, Any] = field(default_factory=dict)
    row_count: int | None = None

    def but(self, **changes: Any) -> _TableEntry:
        return dataclasses.replace(self, **changes)


class Snapshot:
    """A point-in-time view of the tables, isolated from later loads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        version: int,
        tables: dict[str, _TableEntry],
    ):
        self.spark = spark
        self.version = version
        self._folder = folder
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def state(self, name: str) -> dict[str, Any]:
        """Return the table's job state, or an empty dict if the table doesn't exist."""
        return dict(self._tables[name].state) if name in self else {}

    def folders(self, name: str) -> list[str]:
        """Return the table's active folders, excluding any used only by old snapshots or open loads."""
        table = self._tables[name]
        return [self._folder.path(folder) for folder in table.base + table.updates]

    def read(self, name: str) -> DataFrame:
        table = self._tables[name]
        base = self._read_folders(name, table.base).drop("written")
        return (
            upsert_rows(base, self._read_updates(name), table.key)
            if table.updates
            else base
        )

    def row_count(self, name: str) -> int:
        """Return the cached row count, or count the rows if there is no up-to-date value."""
        cached_count = self._tables[name].row_count
        return self.read(name).count() if cached_count is None else cached_count

    def read_matching(
        self,
        name: str,
        wanted: DataFrame,
        values: Sequence[str] | None = None,
        ranges: str | None = None,
    ) -> DataFrame:
        """Return rows whose keys are in ``wanted``, with all columns or only the key and ``values``.

        The scan is pruned to the relevant key ranges, and rows are filtered before updates are
        merged with the base, so the cost scales with ``wanted`` rather than with the table.
        To look up the same keys in several tables, compute ``ranges`` once with ``key_ranges``.
        """
        table = self._tables[name]
        columns = list(table.columns) if values is None else [*table.key, *values]
        stored = self._read_folders(name, table.base + table.updates)
        if not fits_broadcast(stored):
            stored = stored.where(ranges or near_keys(wanted, table.key[0]))
        rows = filter_matching_keys(
            stored.selectExpr(*columns, f"{_WRITE_ORDER} AS written"), wanted, table.key
        )
        if table.updates:
            rows = deduplicate_by_key(rows, table.key, ["written"])
        return rows.selectExpr(*columns)

    def key_ranges(self, names: Sequence[str], wanted: DataFrame) -> str | None:
        """Build a key range predicate covering ``wanted`` for tables that share a key.

        Return None if all the tables are too small to prune.
        """
        for name in names:
            table = self._tables[name]
            if not fits_broadcast(self._read_folders(name, table.base + table.updates)):
                return near_keys(wanted, table.key[0])
        return None

    def _read_updates(self, name: str) -> DataFrame:
        table = self._tables[name]
        rows = self._read_folders(name, table.updates)
        if len(table.updates) > 1:
            rows = deduplicate_by_key(rows, table.key, ["written"])
        return rows.selectExpr(*table.columns)

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read the folders in one scan. The ``written`` partition column sorts in write order."""
        columns = {**self._tables[name].columns, "written": "string"}
        reader = self.spark.read.schema(
            ", ".join(f"{c} {t}" for c, t in columns.items())
        )
        if folders:
            reader = reader.option("basePath", self._folder.path(name))
        return reader.parquet(*map(self._folder.path, folders)).selectExpr(*columns)


class Load(Snapshot):
    """A multi-table transaction whose changes are hidden from other readers until ``publish``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._start = snapshot = warehouse.snapshot()
        self._written: list[str] = []
        super().__init__(
            snapshot.spark, snapshot._folder, snapshot.version, dict(snapshot._tables)
        )

    def create_if_absent(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table from a DDL schema string, unless it already exists."""
        if name not in self:
            columns = dict(self.spark.read.schema(schema).parquet().dtypes)
            self._tables[name] = _TableEntry(columns, list(key), list(partition_by))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table's data and schema with ``rows``, and clear its job state."""
        table = _TableEntry(dict(rows.dtypes), list(key), list(partition_by))
        self._tables[name] = table.but(
            base=[self._write(name, table, rows, by_range=True)]
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows. For a keyed table, the caller must ensure that their keys are new."""
        table = self._tables[name]
        base = [*table.base, self._write(name, table, rows)]
        self._tables[name] = table.but(base=base, row_count=None)

    def upsert(self, name: str, rows: DataFrame, defer_fold: bool = False) -> None:
        """Upsert ``rows``, which must be unique by key, replacing any matching stored rows.

        With ``defer_fold``, even large updates are not compacted until ``MAX_UPDATE_FOLDERS`` is
        reached. This avoids rewriting the base of a table that is read by key rather than scanned.
        """
        table = self._tables[name]
        if not table.key:
            raise ValueError(f"{name} has no key to upsert by")
        if table.base or table.updates:
            updates = [*table.updates, self._write(name, table, rows)]
            self._tables[name] = table.but(updates=updates, row_count=None)
            self._fold_updates(name, defer_fold)
        else:
            base = [self._write(name, table, rows, by_range=True)]
            self._tables[name] = table.but(base=base, row_count=None)

    def add(self, name: str, deltas: DataFrame) -> None:
        """Increment every non-key column of an aggregate table by ``deltas``."""
        table = self._tables[name]
        existing = self.read_matching(name, deltas.selectExpr(*table.key).distinct())
        sums = {c: f"sum({c})" for c in table.columns if c not in table.key}
        self.upsert(name, aggregate(existing.unionByName(deltas), table.key, **sums))

    def compact(self, name: str) -> None:
        """Rewrite the table into a single folder so that reads need no merge."""
        table = self._tables[name]
        rows = self.read(name)
        if table.updates and not table.partition_by and not fits_broadcast(rows):
            base = self._read_folders(name, table.base).drop("written")
            rows = upsert_by_range(base, self._read_updates(name), table.key)
            folder = self._write(name, table, rows)
        else:
            folder = self._write(name, table, rows, by_range=True)
        self._tables[name] = table.but(base=[folder], updates=[])

    def record(self, name: str, **state: Any) -> None:
        """Store small JSON values as job state, published atomically with the table's rows."""
        table = self._tables[name]
        self._tables[name] = table.but(state={**table.state, **state})

    def record_row_count(self, name: str, rows: int) -> None:
        """Cache the row count in the manifest until the table's data changes."""
        self._tables[name] = self._tables[name].but(row_count=rows)

    def publish(self) -> None:
        """Commit all changes atomically. Concurrent loads of other tables do not conflict."""
        original = self._start._tables
        changed = {
            name: t for name, t in self._tables.items() if t != original.get(name)
        }
        while changed:
            latest = self.warehouse.snapshot()
            conflicts = [
                name
                for name in changed
                if latest._tables.get(name) != original.get(name)
            ]
            if conflicts:
                self.discard()
                raise LoadConflict(f"changed by another load: {', '.join(conflicts)}")
            tables = {
                name: asdict(t) for name, t in {**latest._tables, **changed}.items()
            }
            temp_path = f"_manifests/draft-{uuid4().hex}"
            self._folder.create_text(temp_path, json.dumps(tables, indent=1))
            if self._folder.rename(temp_path, _manifest_path(latest.version + 1)):
                break
            self._folder.remove(temp_path)
        self._written.clear()

    def discard(self) -> None:
        """Remove the unpublished folders that this load wrote."""
        while self._written:
            self._folder.remove(self._written.pop())

    def _fold_updates(self, name: str, defer: bool) -> None:
        table = self._tables[name]
        at_folder_limit = len(table.updates) >= MAX_UPDATE_FOLDERS
        if not at_folder_limit and (
            defer or fits_broadcast(self._read_folders(name, table.updates))
        ):
            return
        base_bytes = sum(map(self._folder.size, table.base))
        if sum(map(self._folder.size, table.updates)) >= MAX_UPDATE_SHARE * base_bytes:
            self.compact(name)
        elif at_folder_limit:
            merged_folder = self._write(
                name, table, self._read_updates(name), by_range=True
            )
            self._tables[name] = table.but(updates=[merged_folder])

    def _write(
        self, name: str, table: _TableEntry, rows: DataFrame, by_range: bool = False
    ) -> str:
        """Write key-sorted files to a new folder. With ``by_range``, range-partition large inputs."""
        write_order = f"{self.version + 1:010d}-{len(self._written):06d}"
        folder = f"{name}/written={write_order}-{uuid4().hex}"
        self._written.append(folder)
        rows = rows.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in table.columns.items())
        )
        sort_cols = [*table.partition_by, *table.key]
        if table.key and by_range and not fits_broadcast(rows):
            rows = rows.repartitionByRange(*sort_cols)
        elif table.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            rows = rows.hint("rebalance", *table.partition_by)
        if table.key:
            rows = rows.sortWithinPartitions(*sort_cols)
        writer = rows.write.options(**NO_SUCCESS_FILE).partitionBy(*table.partition_by)
        writer.parquet(self._folder.path(folder))
        return folder


class Warehouse:
    """A set of tables under one root folder. Requires a file system with atomic file renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, root)
        self._latest = Snapshot(spark, self._folder, 0, {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path for a non-table artifact, such as dead-letter records or a model."""
        return self._folder.path(name)

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        version, step = self._latest.version, 1
        while step:
            if self._folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._latest.version:
            entries = json.loads(self._folder.read_text(_manifest_path(version)))
            tables = {name: _TableEntry(**entry) for name, entry in entries.items()}
            self._latest = Snapshot(self.spark, self._folder, version, tables)
        return self._latest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a load that is published when the block exits, or discarded if it raises."""
        load = Load(self)
        try:
            yield load
        except Exception:
            load.discard()
            raise
        load.publish()

    def rebuild(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite one table in a separate load and return the published rows."""
        with self.load() as load:
            load.replace(name, rows, key, partition_by)
        return load.read(name)


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:010d}.json"
