"""Versioned schema migrations for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions.days import start_of_month
from orderdock.functions.money import round_to_cents
from orderdock.operators.constraints import require_same_keys
from orderdock.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class Migration:
    """A schema migration. ``partition_by`` lists the partition columns after it is applied."""

    version: int
    change: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()


STAGING_MIGRATIONS = (
    Migration(1, lambda df: df.withColumnRenamed("status", "order_status")),
    Migration(2, lambda df: df.withColumn("amount", F.expr(round_to_cents("amount")))),
    Migration(
        3,
        lambda df: df.withColumn("order_month", F.expr(start_of_month("ordered_at"))),
        partition_by=["order_month"],
    ),
)


def schema_version(snapshot: Snapshot, table: str) -> int:
    return snapshot.state(table).get("schema_version", 0)


def align_to_stored_schema(
    df: DataFrame, snapshot: Snapshot, table: str, migrations: Sequence[Migration]
) -> DataFrame:
    """Upgrade ``df`` from the table's initial schema by replaying the applied migrations."""
    for migration in sorted(migrations, key=lambda migration: migration.version):
        if migration.version <= schema_version(snapshot, table):
            df = migration.change(df)
    return df


def migrate(
    warehouse: Warehouse,
    table: str,
    key_cols: Sequence[str],
    migrations: Sequence[Migration],
    up_to: int | None = None,
) -> int:
    """Apply the pending migrations in a single rewrite and return the table's schema version.

    The data and version are published atomically, and only if the table's keys are unchanged.
    """
    with warehouse.load() as load:
        current_version = schema_version(load, table)
        pending = sorted(
            (
                m
                for m in migrations
                if current_version < m.version <= (inf if up_to is None else up_to)
            ),
            key=lambda migration: migration.version,
        )
        if not pending:
            return current_version
        state = {**load.state(table), "schema_version": pending[-1].version}
        df = original_df = load.read(table)
        for migration in pending:
            df = migration.change(df)
        load.replace(table, df, key_cols, pending[-1].partition_by)
        require_same_keys(original_df, load.read(table), key_cols)
        load.record(table, **state)
    return pending[-1].version
