"""Individual order ingest steps over a dataset directory, for debugging loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions import coerce, json
from orderdock.functions.days import utc_datetime
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import repartition_small_input
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders import paging, reports
from orderdock.plans.orders.ingest import (
    DEAD_LETTERS,
    STAGING,
    deduplicate_orders,
    preview_staging_upsert,
    with_loaded_at,
)
from orderdock.plans.orders.paging import PAGE_KEY, RUN_KEY
from orderdock.plans.orders.queries import DEFAULT_DAY, scan_orders
from orderdock.plans.orders.records import validate_messages
from orderdock.plans.orders.scan import Scan, evaluate_runs, page_records
from orderdock.schemas import ORDER_FIELDS
from orderdock.sources.database import BATCH_SIZE
from orderdock.sources.dataset import read_table
from orderdock.sources.dead_letters import dead_letter_line_sql


def day_filter(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Return the recorded API responses that the ingest reads for ``day``."""
    return paging.filter_run_days(read_table(spark, data_dir, "order_pages"), day, day)


def iso_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recorded day with its ISO date argument, run count and dead-letter directory."""
    responses = read_table(spark, data_dir, "order_pages")
    return aggregate(responses, ["run_day"], runs="count(DISTINCT shop_id)").selectExpr(
        "*",
        "date_format(run_day, 'yyyy-MM-dd') AS day_argument",
        f"concat('{DEAD_LETTERS}/run_day=', day_argument) AS dead_letter_folder",
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON types of each body and its envelope fields; null if malformed or missing."""
    responses = repartition_small_input(read_table(spark, data_dir, "order_pages"))
    return json.with_parsed_json(responses, "body", "envelope").selectExpr(
        *PAGE_KEY,
        "attempt_no",
        f"{json.json_type('envelope')} AS body_type",
        f"{json.json_type(json.member('envelope', 'data'))} AS data_type",
        f"{json.json_type(json.member('envelope', 'has_more'))} AS has_more_type",
    )


def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every fetched page into records, including pages that no scan reaches."""
    records = page_records(read_table(spark, data_dir, "order_pages")).where(
        "pos IS NOT NULL"
    )
    return records.selectExpr(*PAGE_KEY, "pos", f"{json.json_text('record')} AS record")


def order_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each scanned record to its five order fields as JSON text, before type coercion."""
    field_exprs = (
        f"{json.json_text(json.member('record', c))} AS {c}" for c in ORDER_FIELDS
    )
    scan = Scan(read_table(spark, data_dir, "order_pages"), *field_exprs)
    return scan.records.selectExpr(*PAGE_KEY, "pos", *ORDER_FIELDS)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanned record's typed fields. Rejects retain successfully coerced values."""
    return scan_orders(spark, data_dir).records.selectExpr(
        *PAGE_KEY, "pos", *ORDER_FIELDS
    )


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing or null field in a scanned record, and per non-object record."""
    field_errors = scan_orders(spark, data_dir).rejects.selectExpr(
        *PAGE_KEY,
        "pos",
        "explode(str_to_map(error, '; ', ': ')) AS (field_name, fault)",
    )
    return field_errors.where("fault IN ('missing', 'null', 'not an object')")


def amount_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic messages whose amount is coercible but negative, regardless of magnitude."""
    parsed = json.with_parsed_json(_read_payloads(spark, data_dir), "payload", "record")
    messages, scalars = json.with_scalars(parsed, "record", ["amount"])
    amount = scalars["amount"]
    is_negative = f"NOT ({coerce.is_not_negative(amount)}) AND {coerce.to_amount(amount)} IS NOT NULL"
    negative_amount = (
        f"explode(IF({is_negative}, array({amount.text}), NULL)) AS amount_as_sent"
    )
    return messages.selectExpr("message_id", negative_amount).distinct()


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic message as valid or rejected, with its validation error, if any."""
    validated = validate_messages(_read_payloads(spark, data_dir))
    return validated.select("message_id", "is_valid", "bad_fields", "error").distinct()


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each rejected record as a dead-letter line, with its source page and position."""
    line_expr = f"{dead_letter_line_sql('record', 'error')} AS line_text"
    return scan_orders(spark, data_dir).rejects.selectExpr(*PAGE_KEY, "pos", line_expr)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected records per day across all shops."""
    runs = evaluate_runs(read_table(spark, data_dir, "order_pages"))
    return aggregate(
        runs,
        ["run_day"],
        valid_rows="sum(valid_rows)",
        rejected_rows="sum(rejected_rows)",
    )


def reject_rate_gate(
    spark: SparkSession, data_dir: str, max_rate: float = 0.01
) -> DataFrame:
    """Check each run's reject rate against the limit, with and without ``fail_if_all_rejected``."""
    count_columns = ["valid_rows", "rejected_rows"]
    return evaluate_runs(read_table(spark, data_dir, "order_pages")).selectExpr(
        *RUN_KEY,
        "try_divide(rejected_rows, valid_rows + rejected_rows) AS reject_rate",
        f"{RejectThreshold(max_rate).trips(*count_columns)} AS trips",
        f"{RejectThreshold(max_rate, fail_if_all_rejected=True).trips(*count_columns)} AS trips_strict",
    )


def loaded_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted rows (including duplicates) and distinct orders per day."""
    submitted = scan_orders(spark, data_dir).submitted
    return aggregate(
        submitted,
        ["run_day"],
        loaded_rows="count(*)",
        order_count="count(DISTINCT order_id)",
    )


def batch_assignment(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each valid record to a load batch."""
    return reports.assign_batches(scan_orders(spark, data_dir), batch_size)


def collapse_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated orders a backfill merges, with their source page and position."""
    deduplicated = deduplicate_orders(scan_orders(spark, data_dir).submitted)
    return deduplicated.selectExpr(*ORDER_FIELDS, *PAGE_KEY, "pos")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staging table after a backfill, using a single join and without publishing."""
    stored = read_table(spark, data_dir, STAGING)
    return preview_staging_upsert(
        stored, with_loaded_at(scan_orders(spark, data_dir).submitted)
    )


def load_timestamp(
    spark: SparkSession, data_dir: str, loaded_at: datetime = utc_datetime(2026, 4, 1)
) -> DataFrame:
    """Count staging rows per load timestamp, as if all runs were loaded at ``loaded_at``."""
    timestamped = with_loaded_at(scan_orders(spark, data_dir).submitted, loaded_at)
    upserted = preview_staging_upsert(read_table(spark, data_dir, STAGING), timestamped)
    return aggregate(upserted, ["loaded_at"], order_count="count(*)")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "order_messages").select("message_id", "payload")
    )
