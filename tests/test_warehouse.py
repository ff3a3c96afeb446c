"""Tests for atomic warehouse loads and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from orderdock import Warehouse
from orderdock.operators.upsert import upsert_rows, upsert_by_range
from orderdock.sources import warehouse as storage
from orderdock.sources.files import Folder
from orderdock.sources.scratch import scratch_folder, scratch_scope
from orderdock.sources.warehouse import Load, LoadConflict
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "k bigint, v string"


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.rebuild("t", create_df(spark, SCHEMA, [(1, "one"), (2, "two")]), ["k"])
    return warehouse


def list_warehouse_files(warehouse):
    return sorted(
        path for path in Path(warehouse.path("")).rglob("*") if path.is_file()
    )


def test_create_if_absent_preserves_existing_table(stocked):
    with stocked.load() as load:
        load.create_if_absent("t", "other int")
        load.create_if_absent("new", "a int, b array<string>")
    assert collect_sorted_tuples(stocked.read("t")) == [(1, "one"), (2, "two")]
    assert stocked.read("new").dtypes == [("a", "int"), ("b", "array<string>")]
    assert stocked.read("new").isEmpty()


def test_load_reads_own_writes_and_is_isolated_until_published(spark, stocked):
    reader = Warehouse(spark, stocked.path(""))
    original_df = reader.read("t")
    with stocked.load() as load:
        load.upsert("t", create_df(spark, SCHEMA, [(2, None), (3, "three")]))
        load.replace("u", create_df(spark, SCHEMA, []))
        load.record("t", position=7)
        assert load.read("t").count() == 3
        assert (reader.read("t").count(), reader.snapshot().tables()) == (2, ["t"])
    assert collect_sorted_tuples(reader.read("t")) == [
        (1, "one"),
        (2, None),
        (3, "three"),
    ]
    assert reader.snapshot().tables() == ["t", "u"]
    assert reader.snapshot().state("t") == {"position": 7}
    assert collect_sorted_tuples(original_df) == [(1, "one"), (2, "two")]


def test_failed_write_rolls_back_load(spark, stocked):
    original_files = list_warehouse_files(stocked)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS k", "string(1 / (id - 99)) AS v"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), stocked.load() as load:
        load.upsert("t", create_df(spark, SCHEMA, [(1, "changed")]))
        load.upsert("t", failing_df.coalesce(1))
    assert collect_sorted_tuples(stocked.read("t")) == [(1, "one"), (2, "two")]
    assert list_warehouse_files(stocked) == original_files


def test_concurrent_loads_conflict_only_on_same_table(spark, stocked):
    first_load = Load(stocked)
    second_load = Load(stocked)
    other_table_load = Load(stocked)
    first_load.upsert("t", create_df(spark, SCHEMA, [(1, "first")]))
    second_load.upsert("t", create_df(spark, SCHEMA, [(2, "second")]))
    other_table_load.replace("u", create_df(spark, SCHEMA, [(9, "nine")]))
    first_load.publish()
    other_table_load.publish()
    with pytest.raises(LoadConflict):
        second_load.publish()
    assert collect_sorted_tuples(stocked.read("t")) == [(1, "first"), (2, "two")]
    assert collect_sorted_tuples(stocked.read("u")) == [(9, "nine")]


@pytest.mark.parametrize(("share", "base_rewritten"), [(100.0, False), (0.0, True)])
def test_accumulated_updates_are_compacted(
    spark, stocked, monkeypatch, share, base_rewritten
):
    monkeypatch.setattr(storage, "MAX_UPDATE_FOLDERS", 3)
    monkeypatch.setattr(storage, "MAX_UPDATE_SHARE", share)
    base_files = set(stocked.read("t").inputFiles())
    for n in range(3, 7):
        with stocked.load() as load:
            load.upsert(
                "t", create_df(spark, SCHEMA, [(2, f"version {n}"), (n, "new")])
            )
    result_df = stocked.read("t")
    assert collect_sorted_tuples(result_df) == [
        (1, "one"),
        (2, "version 6"),
        *((n, "new") for n in range(3, 7)),
    ]
    folders = {
        Path(file.removeprefix("file://")).parent for file in result_df.inputFiles()
    }
    assert (
        folders == set(map(Path, stocked.snapshot().folders("t"))) and len(folders) <= 3
    )
    assert base_files.isdisjoint(result_df.inputFiles()) == base_rewritten


def test_only_large_updates_trigger_immediate_compaction(spark, warehouse, as_if_huge):
    def upsert(num_keys):
        with warehouse.load() as load:
            load.create_if_absent("t", SCHEMA, ["k"])
            load.upsert(
                "t",
                spark.range(0, num_keys, 1, 1).selectExpr(
                    "id AS k", "string(-id) AS v"
                ),
            )
        return len(load.folders("t")), load.row_count("t")

    assert [upsert(20_000), upsert(10), upsert(80_000)] == [
        (1, 20_000),
        (2, 20_000),
        (1, 80_000),
    ]


def test_deferred_compaction_runs_at_update_folder_limit(
    spark, stocked, monkeypatch, as_if_huge
):
    def upsert(value):
        with stocked.load() as load:
            load.upsert("t", create_df(spark, SCHEMA, [(2, value)]), defer_fold=True)
        return len(load.folders("t"))

    monkeypatch.setattr(storage, "MAX_UPDATE_FOLDERS", 3)
    assert [upsert("a"), upsert("b"), upsert(None)] == [2, 3, 1]
    assert collect_sorted_tuples(stocked.read("t")) == [(1, "one"), (2, None)]


def test_recorded_row_count_is_invalidated_when_table_changes(spark, stocked):
    with stocked.load() as load:
        load.record_row_count("t", 99)
    with stocked.load() as load:
        assert load.row_count("t") == 99
        load.append("t", create_df(spark, SCHEMA, [(3, "three")]))
    assert stocked.snapshot().row_count("t") == 3


def test_deltas_are_added_to_latest_totals(spark, warehouse):
    schema = "k int, n bigint"
    warehouse.rebuild("t", create_df(spark, schema, [(1, 5), (2, 7)]), ["k"])
    with warehouse.load() as load:
        for _ in range(2):
            load.add("t", create_df(spark, schema, [(1, -5), (3, 1), (3, 2)]))
    assert collect_sorted_tuples(warehouse.read("t")) == [(1, -5), (2, 7), (3, 6)]
    assert collect_sorted_tuples(
        load.read_matching("t", create_df(spark, "k int", [(1,), (4,)]))
    ) == [(1, -5)]


def test_partitioned_table_supports_append_and_compaction(spark, warehouse):
    schema = "day date, v int"
    days = [date(1, 1, 1), date(2026, 3, 1), None]
    for batch_index in range(2):
        with warehouse.load() as load:
            load.create_if_absent("t", schema, partition_by=["day"])
            load.append(
                "t", create_df(spark, schema, [(day, batch_index) for day in days])
            )
    assert set(collect_sorted_tuples(warehouse.read("t"))) == {
        (day, n) for day in days for n in range(2)
    }
    assert (
        sum("/day=2026-03-01/" in file for file in warehouse.read("t").inputFiles())
        == 2
    )

    appended_rows = collect_sorted_tuples(warehouse.read("t"))
    with warehouse.load() as load:
        load.compact("t")
    assert collect_sorted_tuples(warehouse.read("t")) == appended_rows
    assert (
        sum("/day=2026-03-01/" in file for file in warehouse.read("t").inputFiles())
        == 1
    )


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_own_folders(spark):
    unscoped_path = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_path = scratch_folder(spark, "test")
        assert Folder(spark, scoped_path).exists()
    assert (
        Folder(spark, unscoped_path).exists()
        and not Folder(spark, scoped_path).exists()
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_path.startswith(checkpoint_dir)


def test_upsert_by_range_matches_upsert_rows_with_single_shuffle(spark, as_if_huge):
    base_df = create_df(
        spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (4, "e")]
    )
    updates_df = create_df(spark, SCHEMA, [(2, None), (3, "new"), (None, "new")])
    result_df = upsert_by_range(base_df, updates_df, ["k"])
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        upsert_rows(base_df, updates_df, ["k"])
    )
