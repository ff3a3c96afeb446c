"""Table-level data quality tests and referential integrity checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions.status import KNOWN_STATUSES, normalize_status, has_status
from orderdock.operators.aggregate import aggregate
from orderdock.operators.constraints import find_violations
from orderdock.operators.skew import skew_safe_join
from orderdock.parallel import run_concurrently
from orderdock.schemas import ORDER_VALUES
from orderdock.sources.scratch import materialize
from orderdock.sources.warehouse import Load, Warehouse

Tables = Mapping[str, DataFrame]

MAX_PRODUCT_AGE_HOURS = 168


@dataclass(frozen=True)
class DataTest:
    """A data test. ``failing`` takes the tested table and all tables, and returns failing rows."""

    name: str
    table: str
    failing: Callable[[DataFrame, Tables], DataFrame]


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint: every non-null child value must exist in the parent column."""

    name: str
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class _RowRule:
    """A rule evaluated independently on each row, so multiple rules can share one scan."""

    is_bad: str

    def __call__(self, rows: DataFrame, _: Tables) -> DataFrame:
        return rows.where(self.is_bad)


def make_row_rule(failure_condition: str) -> Callable[[DataFrame, Tables], DataFrame]:
    return _RowRule(failure_condition)


def _find_duplicate_titles(products: DataFrame, _: Tables) -> DataFrame:
    normalized_products = products.selectExpr(
        "*", f"{normalize_status('title')} AS clean_title"
    )
    duplicate_titles = aggregate(
        normalized_products, ["clean_title"], copies="count(*)"
    ).where("copies > 1")
    return skew_safe_join(
        normalized_products, materialize(duplicate_titles), ["clean_title"], "left_semi"
    )


def _find_stale_products(products: DataFrame, _: Tables) -> DataFrame:
    freshness_cutoff = products.selectExpr(
        f"max(fetched_at) - INTERVAL {MAX_PRODUCT_AGE_HOURS} HOURS"
    )
    return products.where(F.col("fetched_at") < freshness_cutoff.scalar())


def _find_orphan_changes(changes: DataFrame, tables: Tables) -> DataFrame:
    changed_orders = aggregate(changes, ["order_id"], inserted="bool_or(op = 'I')")
    orphan_keys = changed_orders.where("NOT inserted").join(
        tables["stg_orders"], "order_id", "left_anti"
    )
    return skew_safe_join(changes, materialize(orphan_keys), ["order_id"], "left_semi")


_ANY_VALUE_NULL = " OR ".join(f"{c} IS NULL" for c in ORDER_VALUES)

DATA_TESTS = (
    DataTest(
        "status_accepted",
        "stg_orders",
        make_row_rule(f"NOT {has_status('status', KNOWN_STATUSES)}"),
    ),
    DataTest("amount_whole_cents", "stg_orders", make_row_rule("amount % 0.01 != 0")),
    DataTest(
        "ordered_before_loaded", "stg_orders", make_row_rule("ordered_at > loaded_at")
    ),
    DataTest(
        "price_positive", "products", make_row_rule("price IS NULL OR price <= 0")
    ),
    DataTest("title_unique", "products", _find_duplicate_titles),
    DataTest("product_fresh", "products", _find_stale_products),
    DataTest(
        "change_complete",
        "order_changes",
        make_row_rule(f"op != 'D' AND ({_ANY_VALUE_NULL})"),
    ),
    DataTest("change_order_known", "order_changes", _find_orphan_changes),
)

RELATIONSHIPS = (
    Relationship("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
    Relationship("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    Relationship("line_part", "lineitem", "l_partkey", "part", "p_partkey"),
    Relationship("customer_nation", "customer", "c_nationkey", "nation", "n_nationkey"),
    Relationship("order_has_lines", "orders", "o_orderkey", "lineitem", "l_orderkey"),
)


def get_failures_table_name(tested_table: str) -> str:
    """Return the name of the table that stores failing rows, each tagged with its ``test_name``."""
    return f"failing_{tested_table}"


def run_data_tests(
    warehouse: Warehouse, tables: Tables, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Publish the failing rows of all tests, and return one row of counts per test."""
    tests_by_table: dict[str, list[DataTest]] = {}
    for test in tests:
        tests_by_table.setdefault(test.table, []).append(test)
    with warehouse.load() as load:
        tasks = (
            partial(store_failures, load, tables, *table_and_tests)
            for table_and_tests in tests_by_table.items()
        )
        return reduce(DataFrame.unionByName, run_concurrently(load.spark, *tasks))


def check_relationships(
    tables: Tables, relationships: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Count null foreign keys and orphan rows for each relationship."""
    return reduce(
        DataFrame.unionByName,
        (_count_orphans(tables, relationship) for relationship in relationships),
    )


def store_failures(
    load: Load, tables: Tables, name: str, tests: Sequence[DataTest]
) -> DataFrame:
    """Run one table's tests, store failing rows within ``load``, and return counts per test."""
    rows = tables[name]
    row_rules = {
        test.name: test.failing.is_bad
        for test in tests
        if isinstance(test.failing, _RowRule)
    }
    batched_rules = row_rules if len(row_rules) > 1 else {}
    failure_dfs = [
        test.failing(rows, tables).selectExpr(
            f"'{test.name}' AS test_name", *rows.columns
        )
        for test in tests
        if test.name not in batched_rules
    ]
    if batched_rules:
        failure_dfs.append(
            find_violations(rows, batched_rules).selectExpr(
                "rule AS test_name", *rows.columns
            )
        )
    load.replace(
        get_failures_table_name(name), reduce(DataFrame.unionByName, failure_dfs)
    )
    return _summarize_results(rows, load.read(get_failures_table_name(name)), tests)


def _summarize_results(
    rows: DataFrame, failures: DataFrame, tests: Sequence[DataTest]
) -> DataFrame:
    result_structs = ", ".join(
        f"struct('{test.name}' AS test_name, count_if(test_name IS NULL) AS checked_rows, "
        f"count_if(test_name = '{test.name}') AS failing_rows)"
        for test in tests
    )
    tagged_rows = failures.select("test_name").union(rows.selectExpr("NULL"))
    counts = tagged_rows.selectExpr(f"inline(array({result_structs}))")
    return counts.selectExpr("*", "failing_rows = 0 AS passed")


def _count_orphans(tables: Tables, relationship: Relationship) -> DataFrame:
    """Count orphans with a union and aggregation, avoiding join skew from hot or null keys."""
    child_keys = tables[relationship.child_table].selectExpr(
        f"{relationship.child_column} AS value", "true AS is_child"
    )
    parent_keys = tables[relationship.parent_table].selectExpr(
        relationship.parent_column, "false"
    )
    key_stats = aggregate(
        child_keys.union(parent_keys),
        ["value"],
        children="count_if(is_child)",
        unmatched="min(is_child)",
    )
    is_orphan = "unmatched AND value IS NOT NULL"
    return key_stats.selectExpr(
        f"'{relationship.name}' AS test_name",
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE value IS NULL), 0) AS null_keys",
        f"coalesce(sum(children) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
        f"min(value) FILTER (WHERE {is_orphan}) AS least_orphan",
        f"count_if({is_orphan}) = 0 AS passed",
    )
