"""Ad hoc SQL queries against the published tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from orderdock.sources.warehouse import Warehouse


def run_sql(
    warehouse: Warehouse, statement: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL on the latest published snapshot; ``SHOW TABLES`` lists the available tables.

    All tables are registered as temporary views from a single snapshot, so the query is isolated
    from loads published while it runs. ``args`` binds the statement's ``:name`` parameters.
    """
    snapshot = warehouse.snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table)
    return warehouse.spark.sql(statement, args=args)
