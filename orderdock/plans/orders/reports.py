"""Reports on each run's requests, records, pages and load batches."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from orderdock.functions import json
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, running_sum
from orderdock.operators.skew import skew_safe_join
from orderdock.plans.orders import paging
from orderdock.plans.orders.paging import PAGE_KEY, RUN_KEY
from orderdock.plans.orders.scan import OrderScan, with_row_offsets
from orderdock.schemas import ORDER_FIELDS
from orderdock.sources.api import RetryPolicy
from orderdock.sources.scratch import materialize


def build_fetch_report(
    responses: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report each page's fetch result, attempt count and total backoff time."""
    cumulative_backoffs = ", ".join(map(str, accumulate(retry.waits(), initial=0)))
    metadata = responses.selectExpr(
        *PAGE_KEY, "attempt_no", "http_status", "octet_length(body) AS bytes"
    )
    return paging.select_final_responses(metadata, retry).selectExpr(
        *PAGE_KEY,
        "fetched",
        "attempts",
        f"element_at(array({cumulative_backoffs}), attempts) AS backoff_s",
        "http_status AS last_status",
        "IF(fetched, bigint(bytes), NULL) AS body_bytes",
    )


def extract_raw_records(responses: DataFrame) -> DataFrame:
    """Return each scanned record as JSON text, numbered in arrival order within its run."""
    record_struct = (
        f"struct({json.json_type('r')} AS json_type, {json.json_text('r')} AS record)"
    )
    pages = paging.parse_pages(paging.select_final_bodies(responses)).selectExpr(
        *PAGE_KEY,
        "page_state",
        "page_records",
        f"transform(data, r -> {record_struct}) AS records",
    )
    return (
        with_row_offsets(materialize(pages))
        .selectExpr(*PAGE_KEY, "rows_before", "posexplode(records) AS (pos, element)")
        .selectExpr(
            *PAGE_KEY, "pos", "rows_before + pos + 1 AS arrival_no", "element.*"
        )
    )


def build_validation_report(scan: OrderScan) -> DataFrame:
    """Report each scanned record's validation result. Fields are null unless all five are valid."""
    value_exprs = (f"IF(is_valid, {c}, NULL) AS {c}" for c in ORDER_FIELDS)
    return scan.records.selectExpr(
        *PAGE_KEY, "pos", "is_valid", "bad_fields", *value_exprs
    )


def build_run_report(runs: DataFrame) -> DataFrame:
    """Report each run's counts, outcome and the exit code it would return as a standalone job."""
    count_columns = ["pages", "valid_rows", "rejected_rows"]
    exit_code = "IF(outcome = 'loaded', 0, 1) AS exit_code"
    return runs.selectExpr(
        *RUN_KEY, *count_columns, "outcome", "loaded_rows", exit_code
    )


def build_page_report(scan: OrderScan) -> DataFrame:
    """Report each page's record count, running total and duplicates from the run's earlier pages.

    Duplicates are counted as valid records minus those on their order's first page, which needs
    only aggregations and avoids a join on the order key.
    """
    records = scan.records
    occurrences = aggregate(
        records.where("is_valid"), [*PAGE_KEY, "order_id"], copies="count(*)"
    )
    first_occurrences = aggregate(
        occurrences,
        [*RUN_KEY, "order_id"],
        page_no="min(page_no)",
        copies="min_by(copies, page_no)",
    )
    count_deltas = records.selectExpr(
        *PAGE_KEY, "1 AS records", "bigint(is_valid) AS repeats"
    ).union(first_occurrences.selectExpr(*PAGE_KEY, "0", "-copies"))
    pages = aggregate(
        count_deltas, PAGE_KEY, records="sum(records)", repeated_orders="sum(repeats)"
    )
    return (
        Sequences.of(materialize(pages), RUN_KEY, ["page_no"])
        .measure(running_records=running_sum("records"))
        .rows.selectExpr(*PAGE_KEY, "records", "running_records", "repeated_orders")
    )


def assign_batches(scan: OrderScan, batch_size: int) -> DataFrame:
    """Assign each valid record a one-based ``row_no`` and zero-based ``batch_no`` in its run."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    batch_no = f"(row_no - 1) DIV {batch_size:d} AS batch_no"
    return scan.numbered("is_valid").selectExpr(
        *PAGE_KEY, "pos", "order_id", "row_no", batch_no
    )


def build_batch_report(scan: OrderScan, batch_size: int) -> DataFrame:
    """Report each run's batches with running totals. Failed runs don't flush a partial batch."""
    batches = aggregate(
        assign_batches(scan, batch_size),
        [*RUN_KEY, "batch_no"],
        batch_rows="count(*)",
        running_total="max(row_no)",
        first_order_id="min_by(order_id, row_no)",
        last_order_id="max_by(order_id, row_no)",
    )
    outcomes = scan.runs.selectExpr(*RUN_KEY, "outcome = 'loaded' AS committed")
    return skew_safe_join(batches, outcomes, RUN_KEY).where(
        f"committed OR batch_rows = {batch_size}"
    )
