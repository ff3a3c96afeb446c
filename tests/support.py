"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import re
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderdock.operators.skew import MIN_SLICE_ROWS_KEY
from orderdock.schemas import TABLES

# Comma-separated list of 'awkward', 'awkward-SEED', 'empty', or subdirectories of TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_DATASETS", "awkward,sf0.001").split(",")

RESULT_SCHEMAS = Path(__file__).with_name("result_schemas.ini")

# Split hot keys regardless of row count and disable automatic broadcast joins.
LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_KEY: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Dataset:
    """A directory of Parquet tables, each accessible by name as a list of dicts."""

    def __init__(self, path):
        self.path = str(path)
        self._tables = {}

    def __getitem__(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(self._file(name)).to_pylist()
        return self._tables[name]

    def columns(self, name):
        return pq.read_table(self._file(name)).column_names

    def sql(self, statement):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in TABLES:
                glob_suffix = "/*.parquet" if Path(self._file(name)).is_dir() else ""
                connection.read_parquet(self._file(name) + glob_suffix).create_view(
                    name
                )
            return connection.sql(statement).to_arrow_table()

    def _file(self, name):
        return f"{self.path}/{name}.parquet"


def get_dataset_conf(dataset_name):
    """Return Spark config overrides that force large-input code paths for 'awkward' datasets."""
    return LARGE_INPUT_CONF if dataset_name.startswith("awkward") else {}


@contextmanager
def settings(spark, values):
    """Temporarily set session configs. Use only for unset keys: prior values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def count_rows_read(spark, action):
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_dataset(output_dir: Path, tables, num_files: int = 1) -> Dataset:
    """Write each table round-robin to ``num_files`` Parquet files. Omitted tables are empty."""
    for name in TABLES:
        (output_dir / f"{name}.parquet").mkdir()
        for file_idx in range(num_files):
            part = create_arrow_table(name, tables.get(name, [])[file_idx::num_files])
            pq.write_table(part, output_dir / f"{name}.parquet" / f"{file_idx}.parquet")
    return Dataset(output_dir)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_by(rows, *columns):
    """Group rows into lists in input order, keyed by one column's value or a tuple of several."""
    groups = {}
    for row in rows:
        key = (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        groups.setdefault(key, []).append(row)
    return groups


def assert_declared_schema(result, name, schema_path=RESULT_SCHEMAS):
    """Assert that the result exactly matches its declared schema and has no duplicate keys."""
    schema_config = ConfigParser()
    schema_config.read(schema_path)
    table = result if isinstance(result, pa.Table) else result.toArrow()
    expected_schema = to_arrow_schema(
        StructType.fromDDL(schema_config[name]["columns"])
    )
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected_schema
    ]
    if key_columns := re.findall(r"\w+", schema_config[name]["key"]):
        assert table.group_by(key_columns).aggregate([]).num_rows == table.num_rows


def run_query(query, spark, dataset, schema_path=RESULT_SCHEMAS):
    """Run a query on a dataset and return the result, validated by ``assert_declared_schema``."""
    result_df = query(spark, dataset.path)
    assert_declared_schema(result_df, query.__name__, schema_path)
    return result_df


def assert_same_rows(df, expected, normalisers=None):
    """Compare rows as multisets on the columns of ``df``: floats to nine digits, others exactly.

    ``normalisers`` maps a column name to a function applied to its non-null actual values.
    """
    table = df if isinstance(df, pa.Table) else df.toArrow()
    actual = table.to_pylist()
    columns = table.column_names
    for column, normalise in (normalisers or {}).items():
        for row in actual:
            if row[column] is not None:
                row[column] = normalise(row[column])
    actual_sorted, expected_sorted = (
        sorted((tuple(row[c] for c in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted):
        assert all(
            map(_same, left, right)
        ), f"{columns}\n     got {left}\nexpected {right}"
    assert len(actual_sorted) == len(expected_sorted)


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))
