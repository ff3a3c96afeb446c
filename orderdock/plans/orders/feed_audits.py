"""Order API audits: pagination, failures, schema drift, late-arriving data and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions import json
from orderdock.operators.aggregate import aggregate
from orderdock.operators.quantiles import exact_percentiles
from orderdock.operators.skew import skew_safe_join
from orderdock.plans.orders import paging
from orderdock.plans.orders.paging import RUN_KEY, SUCCEEDED
from orderdock.plans.orders.scan import ARRIVAL_ORDER, OrderScan, Scan
from orderdock.schemas import ORDER_FIELDS
from orderdock.sources.scratch import materialize

BASELINE_DAYS = 7


def build_pagination_report(responses: DataFrame) -> DataFrame:
    """Report where and why each run's scan stopped, and the pages and records left unread."""
    parsed = paging.parse_pages(paging.select_final_bodies(responses))
    pages = materialize(
        parsed.selectExpr(*paging.PAGE_KEY, "page_state", "page_records")
    )
    is_unread = f"page_no >= 1 AND NOT reached AND {paging.PAGE_HAS_RECORDS}"
    return paging.find_scan_stops(
        paging.walk(pages),
        stranded_pages=f"count_if({is_unread})",
        stranded_records=f"sum(IF({is_unread}, page_records, 0))",
    )


def build_health_report(responses: DataFrame) -> DataFrame:
    """Report each run's request counts by result and exact latency percentiles for successes."""
    counts = aggregate(
        responses,
        RUN_KEY,
        requests="count(*)",
        pages="count(DISTINCT page_no)",
        succeeded=f"count_if({SUCCEEDED})",
        throttled="count_if(http_status = 429)",
        server_errors="count_if(http_status >= 500 AND http_status < 600)",
        unanswered="count_if(http_status IS NULL)",
        failure_rate=f"count_if(NOT {SUCCEEDED}) / count(*)",
    )
    latency = exact_percentiles(
        responses.where(SUCCEEDED), RUN_KEY, "elapsed_ms", p50_ms=50, p95_ms=95
    )
    return counts.join(latency.drop("group_size"), RUN_KEY, "left")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records per day, top-level field and JSON type, with each pair's first-seen date."""
    field_types = f"transform_values({json.object_as_map('record')}, (k, v) -> {json.json_type('v')})"
    records = Scan(responses, f"{field_types} AS shape").records_where(
        "shape IS NOT NULL"
    )
    daily_counts = aggregate(records, ["run_day"], day_records="count(*)")
    field_counts = aggregate(
        records.selectExpr("run_day", "explode(shape) AS (field_name, json_type)"),
        ["run_day", "field_name", "json_type"],
        records="count(*)",
    )
    return skew_safe_join(
        field_counts, materialize(daily_counts), ["run_day"]
    ).selectExpr(
        *field_counts.columns,
        "records / day_records AS day_share",
        f"field_name IN {tuple(ORDER_FIELDS)} AS in_model",
        "min(run_day) OVER (PARTITION BY field_name, json_type) AS first_seen",
    )


def compute_arrival_lags(existing: DataFrame, scan: OrderScan) -> DataFrame:
    """Aggregate new orders by the lag in days between order date and first arrival in the feed."""
    first_arrivals = aggregate(
        scan.records_where("is_valid"),
        ["order_id"],
        debut=f"min(struct({', '.join(ARRIVAL_ORDER)}, amount, ordered_at))",
    ).join(existing, "order_id", "left_anti")
    lags = aggregate(
        first_arrivals,
        ["datediff(debut.run_day, date(debut.ordered_at)) AS lag_days"],
        order_count="count(*)",
        amount="sum(debut.amount)",
    )
    # There is one row per lag, so these unpartitioned windows are bounded by the date range.
    share = "sum(order_count) OVER (ORDER BY lag_days) / sum(order_count) OVER ()"
    return lags.selectExpr("*", f"{share} AS cumulative_share")


def detect_volume_anomalies(runs: DataFrame) -> DataFrame:
    """Compare each shop's daily loaded row count with the median of the previous seven days."""
    runs = materialize(runs.selectExpr(*RUN_KEY, "loaded_rows"))
    date_spine = runs.selectExpr("sequence(min(run_day), max(run_day))").scalar()
    shop_days = (
        runs.select("shop_id").distinct().withColumn("run_day", F.explode(date_spine))
    )
    trailing_counts = (
        "collect_list(coalesce(loaded_rows, 0L)) OVER (PARTITION BY shop_id ORDER BY run_day "
        f"ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    median = f"IF(size(week) = {BASELINE_DAYS}, get(sort_array(week), {BASELINE_DAYS // 2}), NULL)"
    volume_status = """CASE
        WHEN loaded_rows IS NULL THEN 'missing'
        WHEN baseline IS NULL THEN 'unknown'
        WHEN 2 * loaded_rows < baseline THEN 'low'
        WHEN loaded_rows > 2 * baseline THEN 'high'
        ELSE 'ok'
    END"""
    return (
        shop_days.join(runs, RUN_KEY, "left")
        .selectExpr("*", f"{trailing_counts} AS week")
        .selectExpr(
            *RUN_KEY,
            "coalesce(loaded_rows, 0L) AS loaded_rows",
            f"{median} AS baseline",
            f"{volume_status} AS verdict",
        )
    )
