"""Verify that incremental jobs match a full rebuild and are idempotent."""

from __future__ import annotations

import pytest

from orderdock import read_table
from orderdock.operators.constraints import ConstraintViolation
from orderdock.plans.changes import daily_totals, mirror
from orderdock.plans.changes.queries import (
    cdc_apply_orders,
    cdc_incremental_daily_totals,
)
from orderdock.plans.maintenance.adhoc import run_sql
from orderdock.plans.maintenance.migrations import (
    STAGING_MIGRATIONS,
    Migration,
    migrate,
)
from orderdock.plans.maintenance.queries import migrate_staging_schema
from orderdock.plans.marts import customers
from orderdock.plans.marts.orders import ORDER_FACT, rebuild_order_fact
from orderdock.plans.orders.ingest import ORDER_KEY, STAGING, ingest_day
from orderdock.plans.quality import data_tests
from orderdock.registry import read_spec_sql
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture
def data(datasets):
    return datasets("awkward")


@pytest.fixture
def stored(spark, data):
    return read_table(spark, data.path, STAGING)


@pytest.fixture
def changes(spark, data):
    return read_table(spark, data.path, "order_changes")


def test_mirror_resumes_from_last_applied_lsn(data, warehouse, stored, changes):
    for end_lsn in (-1, 1500, 700, None):
        mirror.init_mirror(warehouse, stored)
        mirror.apply_changes(warehouse, changes, end_lsn)
    final_snapshot = warehouse.snapshot()
    mirror.apply_changes(warehouse, changes)
    assert warehouse.snapshot().version == final_snapshot.version
    assert final_snapshot.state(mirror.MIRROR) == {
        "last_lsn": max(c["lsn"] for c in data["order_changes"])
    }
    expected = data.sql(read_spec_sql(cdc_apply_orders)).to_pylist()
    assert_same_rows(mirror.present(warehouse.read(mirror.MIRROR)), expected)


def test_incremental_daily_totals_match_full_recompute(
    data, warehouse, stored, changes
):
    for end_lsn in (1500, 1500, None, None):
        daily_totals.init_totals(warehouse, stored)
        daily_totals.update_totals(warehouse, changes, end_lsn)
    recompute_sql = f"""
        SELECT ordered_at::DATE AS order_day, count(*) AS order_count,
               sum(coalesce(amount, 0)) AS amount
        FROM ({read_spec_sql(cdc_apply_orders)}) WHERE ordered_at IS NOT NULL GROUP BY ALL"""
    totals_df = warehouse.read(daily_totals.TOTALS).where(
        "order_count != 0 OR amount != 0"
    )
    assert_same_rows(totals_df, data.sql(recompute_sql).to_pylist())
    expected_deltas = data.sql(read_spec_sql(cdc_incremental_daily_totals)).to_pylist()
    assert_same_rows(daily_totals.get_net_deltas(warehouse), expected_deltas)


def test_customer_dimension_refresh_matches_full_rebuild(
    spark, data, warehouse, stored
):
    customers.rebuild_customers(
        warehouse, warehouse.rebuild(STAGING, stored, ORDER_KEY)
    )
    scan = ingest_day(
        warehouse, read_table(spark, data.path, "order_pages"), "2026-03-20"
    )
    expected = collect_dicts(
        customers.build_customer_dimension(warehouse.read(STAGING))
    )
    for _ in range(2):
        customers.refresh_customers(warehouse, warehouse.read(STAGING), scan.submitted)
        assert_same_rows(warehouse.read(customers.CUSTOMER_DIMENSION), expected)


def test_fact_table_with_duplicate_orders_is_not_published(data, warehouse, stored):
    rebuild_order_fact(warehouse, stored)
    with pytest.raises(ConstraintViolation):
        rebuild_order_fact(warehouse, stored.union(stored))
    assert warehouse.read(ORDER_FACT).count() == len(data[STAGING])


def test_migrations_are_idempotent_and_reject_row_loss(data, warehouse, stored):
    warehouse.rebuild(STAGING, stored, ORDER_KEY)
    assert migrate(warehouse, STAGING, ORDER_KEY, STAGING_MIGRATIONS) == 3
    migrated_snapshot = warehouse.snapshot()
    assert_same_rows(
        migrated_snapshot.read(STAGING),
        data.sql(read_spec_sql(migrate_staging_schema)).to_pylist(),
    )
    assert all(
        "/order_month=" in file for file in migrated_snapshot.read(STAGING).inputFiles()
    )

    assert migrate(warehouse, STAGING, ORDER_KEY, STAGING_MIGRATIONS) == 3
    lossy_migration = Migration(4, lambda df: df.where("order_id != 12"))
    with pytest.raises(ConstraintViolation, match="key_lost"):
        migrate(warehouse, STAGING, ORDER_KEY, [*STAGING_MIGRATIONS, lossy_migration])
    assert warehouse.snapshot().version == migrated_snapshot.version


def test_data_tests_store_failing_rows(spark, data, warehouse):
    tables = {
        test.table: read_table(spark, data.path, test.table)
        for test in data_tests.DATA_TESTS
    }
    assert (
        collect_sorted_tuples(data_tests.run_data_tests(warehouse, tables), "passed")
        == [(False,)] * 8
    )
    failures_df = warehouse.read(data_tests.get_failures_table_name("products"))
    assert_same_rows(
        failures_df.where("test_name = 'price_positive'").drop("test_name"),
        [row for row in data["products"] if (row["price"] or 0) <= 0],
    )


def test_ad_hoc_sql_reads_latest_committed_snapshot(warehouse, stored):
    statement = "SELECT count(*) FROM stg_orders WHERE order_id = :id"
    warehouse.rebuild(STAGING, stored.where("order_id != 12"), ORDER_KEY)
    with warehouse.load() as load:
        load.upsert(STAGING, stored.where("order_id = 12"))
        assert collect_sorted_tuples(run_sql(warehouse, statement, {"id": 12})) == [
            (0,)
        ]
    assert collect_sorted_tuples(run_sql(warehouse, statement, {"id": 12})) == [(1,)]
    assert (STAGING,) in collect_sorted_tuples(
        run_sql(warehouse, "SHOW TABLES"), "tableName"
    )
