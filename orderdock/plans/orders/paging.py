"""Retry and pagination rules for recorded API responses, implemented as set operations.

A *run* fetches one shop's orders for one day from the paginated API. A *response* is the recorded
result of one request. A client would iterate over a run's pages sequentially; here each page is
evaluated independently and a running count determines where pagination stops, so a run of any
length can be distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from orderdock.functions import json
from orderdock.functions.days import day_literal
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import WindowMeasure, Sequences, running_sum
from orderdock.operators.skew import is_underpartitioned, skew_safe_join
from orderdock.sources.api import RetryPolicy
from orderdock.sources.scratch import materialize

RUN_KEY = ["shop_id", "run_day"]
PAGE_KEY = [*RUN_KEY, "page_no"]
RESPONSE_KEY = [*PAGE_KEY, "attempt_no"]

SUCCEEDED = "coalesce(http_status >= 200 AND http_status < 300, false)"

# A page's state is 'fetch_failed', 'bad_body' or 'empty' if it ends the scan without records,
# 'no_more' if it ends the scan with records, and 'more' if the scan continues.
PAGE_HAS_RECORDS = "page_state IN ('more', 'no_more')"
SCAN_FAILED = "stop_reason IN ('fetch_failed', 'bad_body')"


def filter_run_days(
    responses: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Filter responses to an inclusive run day range, pushing the filter down to the file scan."""
    first = day_literal(first_day)
    last = day_literal(last_day)
    return responses.where(f"run_day >= {first} AND run_day <= {last}")


def select_final_responses(
    responses: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Select each page's first success within the retry limit, or else its last allowed attempt.

    Adds ``fetched`` and the number of ``attempts`` used.
    """
    page_window = f"PARTITION BY {', '.join(PAGE_KEY)}"
    attempts_used = (
        f"coalesce(min(IF({SUCCEEDED}, attempts, NULL)) OVER ({page_window}), "
        f"max(attempts) OVER ({page_window}))"
    )
    return (
        _limit_attempts(responses, retry.attempts)
        .selectExpr("*", f"{SUCCEEDED} AS fetched", f"{attempts_used} AS _used")
        .where("attempts = _used")
        .drop("_used")
    )


def select_final_bodies(
    responses: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Select the same rows as ``select_final_responses`` while avoiding a shuffle of the bodies.

    Nearly every page has exactly one success, within the retry limit. The exceptions are identified
    from the metadata columns and joined back, so bodies are parsed in their input partitions. Small
    inputs use the plain shuffle instead, which distributes parsing across all cores.
    """
    if is_underpartitioned(responses):
        return select_final_responses(responses, retry).selectExpr(*responses.columns)
    within_limit = f"attempts <= {retry.attempts}"
    pages = aggregate(
        _limit_attempts(responses, retry.attempts + 1),
        PAGE_KEY,
        regular=f"count_if({SUCCEEDED}) = 1 AND bool_and({within_limit})",
        deciding=(
            f"coalesce(min(attempt_no) FILTER (WHERE {within_limit} AND {SUCCEEDED}), "
            f"max(attempt_no) FILTER (WHERE {within_limit}))"
        ),
    )
    irregular_pages = materialize(pages.where("NOT regular").drop("regular"))
    is_final = f"coalesce(attempt_no = deciding, {SUCCEEDED})"
    return (
        skew_safe_join(responses, irregular_pages, PAGE_KEY, "left")
        .where(is_final)
        .selectExpr(*responses.columns)
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Replace each response body with its ``data`` array, ``page_state`` and ``page_records``."""
    other_columns = [c for c in responses.columns if c != "body"]
    data = json.member("_envelope", "data")
    has_more = json.member("_envelope", "has_more")
    state = f"""CASE
        WHEN NOT {SUCCEEDED} THEN 'fetch_failed'
        WHEN NOT {json.is_object("_envelope")} THEN 'bad_body'
        WHEN data IS NULL THEN IF({json.is_truthy(data)}, 'bad_body', 'empty')
        WHEN size(data) = 0 THEN 'empty'
        ELSE IF({json.is_truthy(has_more)}, 'more', 'no_more')
    END"""
    return (
        json.with_parsed_json(responses, "body", "_envelope")
        .selectExpr("*", f"IF({SUCCEEDED}, {json.array_elements(data)}, NULL) AS data")
        .selectExpr(
            *other_columns,
            "data",
            f"{state} AS page_state",
            "coalesce(size(data), 0) AS page_records",
        )
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``data`` into ``record`` and zero-based ``pos``; empty pages yield one null row."""
    other_columns = [c for c in pages.columns if c != "data"]
    return pages.selectExpr(*other_columns, "posexplode_outer(data) AS (pos, record)")


def walk(
    pages: DataFrame,
    sample_from: DataFrame | None = None,
    also: Mapping[str, WindowMeasure] | None = None,
    **counts: str,
) -> DataFrame:
    """Flag the pages ``reached`` by a scan and add sums of ``counts`` over the preceding pages.

    Page n is reached if pages 1 through n - 1 are all present and in state 'more'.
    ``also`` defines additional window measures over each run's pages.
    """
    also = also or {}
    counts = {"pages_passed": "int(page_state = 'more')", **counts}
    page_counts = {
        name: f"IF(page_no >= 1, {count}, 0)" for name, count in counts.items()
    }
    running_sums = Sequences.of(pages, RUN_KEY, ["page_no"], sample_from).measure(
        **{f"_{name}": running_sum(count) for name, count in page_counts.items()},
        **also,
    )
    return running_sums.rows.selectExpr(
        *pages.columns,
        *also,
        *(f"_{name} - {count} AS {name}" for name, count in page_counts.items()),
        "page_no = pages_passed + 1 AS reached",
    )


def find_scan_stops(flagged_pages: DataFrame, **aggregates: str) -> DataFrame:
    """Compute ``stop_page``, ``stop_reason`` and ``aggregates`` per run from ``walk`` output."""
    terminal_state = "max(page_state) FILTER (WHERE reached AND page_state != 'more')"
    return aggregate(
        flagged_pages,
        RUN_KEY,
        stop_page="count_if(reached AND page_state = 'more') + 1",
        stop_reason=f"coalesce({terminal_state}, 'absent')",
        **aggregates,
    )


def filter_scanned_records(
    records: DataFrame, stops: DataFrame, *also: str
) -> DataFrame:
    """Keep records reached by the scans in ``stops``, adding the run-level expressions ``also``."""
    joined = skew_safe_join(
        records, stops.selectExpr(*RUN_KEY, "stop_page", *also), RUN_KEY
    )
    return joined.where("page_no >= 1 AND page_no <= stop_page").drop("stop_page")


def _limit_attempts(responses: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` attempts for each page.

    Spark also applies the limit before the shuffle, so pages with many attempts don't cause skew.
    """
    attempt_rank = (
        f"row_number() OVER (PARTITION BY {', '.join(PAGE_KEY)} ORDER BY attempt_no)"
    )
    return responses.selectExpr("*", f"{attempt_rank} AS attempts").where(
        f"attempts <= {limit:d}"
    )
