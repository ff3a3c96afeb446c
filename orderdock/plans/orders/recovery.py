"""Triage stored dead letters by error, repair them and load the recoverable orders."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions import json
from orderdock.functions.days import start_of_month
from orderdock.functions.json import Scalar
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import with_stored_row
from orderdock.operators.validation import validate
from orderdock.parallel import run_concurrently
from orderdock.plans.orders.ingest import (
    ORDER_KEY,
    STAGING,
    to_staging_schema,
    with_loaded_at,
)
from orderdock.plans.orders.records import ORDER_RECORD, judge_records
from orderdock.schemas import ORDER_VALUES, TABLES
from orderdock.sources.dead_letters import parse_dead_letters
from orderdock.sources.scratch import materialize, materialize_result
from orderdock.sources.warehouse import Warehouse

UNRECOVERED = "unrecovered_dead_letters"


def _decimal_comma_to_point(value: Scalar) -> Scalar:
    return value._replace(
        text=rf"regexp_replace({value.text}, r'\A(\d++),(\d++)\z', '$1.$2')"
    )


_REPAIRS = {
    "amount": {"repair": _decimal_comma_to_point},
    "ordered_at": {"fallback": "created_at"},
}

REPAIRED_ORDER_RECORD = tuple(
    replace(f, **_REPAIRS.get(f.name, {})) for f in ORDER_RECORD
)


def revalidate_dead_letters(lines: DataFrame) -> DataFrame:
    """Revalidate each line and return it with its JSON type, invalid fields and order ID."""
    records = parse_dead_letters(lines).selectExpr("run_day", "line_text", "record")
    return judge_records(records).selectExpr(
        "run_day",
        f"{json.json_type('record')} AS json_type",
        "bad_fields",
        "order_id",
        "line_text",
    )


def triage_dead_letters(lines: DataFrame) -> DataFrame:
    """Count lines by month and error. Duplicates from reruns count once in ``distinct_lines``."""
    error_counts = aggregate(
        parse_dead_letters(_deduplicate_lines(lines)),
        [
            f"{start_of_month('run_day')} AS run_month",
            "readable",
            "coalesce(error, '') AS error",
        ],
        line_count="sum(copies)",
        distinct_lines="count(*)",
        first_day="min(run_day)",
        last_day="max(run_day)",
    )
    # Errors are free text, so a month may have too many distinct values for one window partition.
    error_counts = materialize(error_counts)
    monthly_totals = materialize(
        aggregate(error_counts, ["run_month"], month_lines="sum(distinct_lines)")
    )
    return skew_safe_join(error_counts, monthly_totals, ["run_month"]).selectExpr(
        *error_counts.columns, "distinct_lines / month_lines AS month_share"
    )


def replay(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert the orders that pass validation after repair, and report each with its ``action``.

    Existing orders are skipped, so the replay is idempotent. The same load overwrites the
    unrecovered dead-letter table with the lines that are unreadable or still invalid.
    """
    return materialize_result(warehouse.spark, partial(_replay, warehouse, lines))


def _replay(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    parsed = parse_dead_letters(_deduplicate_lines(lines)).drop("error")
    validated = materialize(
        validate(parsed, "record", REPAIRED_ORDER_RECORD).drop("record")
    )
    recovered = aggregate(
        validated.where("is_valid"),
        ORDER_KEY,
        line=f"max(struct(run_day, line_text, {', '.join(ORDER_VALUES)}))",
        line_count="sum(copies)",
    )
    unrecovered = validated.where("NOT is_valid").selectExpr(
        "run_day",
        "line_text",
        "copies",
        "IF(readable, error, 'unreadable line') AS error",
    )
    value_exprs = (f"line.{c}" for c in [*ORDER_VALUES, "run_day"])
    orders = materialize(recovered.selectExpr("order_id", *value_exprs, "line_count"))
    with warehouse.load() as load:
        load.create_if_absent(STAGING, TABLES[STAGING], ORDER_KEY)
        report = with_stored_row(
            orders, load.read_matching(STAGING, orders), ORDER_KEY
        ).selectExpr(
            *orders.columns, "IF(stored IS NULL, 'inserted', 'skipped') AS action"
        )
        inserted = to_staging_schema(
            with_loaded_at(report.where("action = 'inserted'")), load
        )
        run_concurrently(
            load.spark,
            partial(load.append, STAGING, inserted),
            partial(load.replace, UNRECOVERED, unrecovered),
        )
    return report


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines per run day, counting ``copies``, so each is parsed only once."""
    return aggregate(lines, ["run_day", "line_text"], copies="count(*)")
