"""Fetch missing pages from the order API and write the responses to the landing table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from orderdock.functions.days import day_literal
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import upsert_rows
from orderdock.parallel import run_concurrently
from orderdock.plans.orders import paging
from orderdock.plans.orders.paging import RESPONSE_KEY, PAGE_KEY, RUN_KEY
from orderdock.schemas import TABLES
from orderdock.sources.api import OrderApi
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Load, Warehouse

LANDING_TABLE = "order_pages"

BLOCK_PAGES = 100
_PREFETCH_GROWTH_FACTOR = 8

log = logging.getLogger(__name__)


def generate_runs(
    shops: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Return one run per ``shop_id`` and day in the date range."""
    days = (
        f"sequence({day_literal(first_day)}, {day_literal(last_day)}, INTERVAL 1 DAY)"
    )
    return (
        shops.select("shop_id")
        .distinct()
        .selectExpr("shop_id", f"explode({days}) AS run_day")
    )


def extract_pages(
    warehouse: Warehouse,
    api: OrderApi,
    runs: DataFrame,
    refetch_failed: bool = False,
    block_pages: int = BLOCK_PAGES,
) -> DataFrame:
    """Fetch until no scan of ``runs`` stops at a missing page, then return the landing table.

    The API only reports whether the next page exists, but a high-volume day must not be fetched by
    a single task. Pages are therefore prefetched in batches: the first requests one block of pages
    per run, and unfinished runs get a growing number of parallel blocks. A block past the end stops
    at its first page. Each batch is published as it is written, so a restart fetches only the rest.

    With ``refetch_failed``, pages where a run previously failed are refetched first, and the new
    attempts replace the old ones.
    """
    with warehouse.load() as load:
        load.create_if_absent(
            LANDING_TABLE, TABLES[LANDING_TABLE], RESPONSE_KEY, partition_by=["run_day"]
        )
    with scratch_scope():
        runs = materialize(runs.select(*RUN_KEY).distinct())
        states = page_states(
            skew_safe_join(warehouse.read(LANDING_TABLE), runs, RUN_KEY, "left_semi"),
            api,
        )
        if refetch_failed:
            states = upsert_rows(
                states,
                page_states(_refetch_failed(warehouse, api, states), api),
                PAGE_KEY,
            )
        fetch_missing_pages(
            warehouse, api, runs, states, _append_responses, block_pages
        )
    return warehouse.read(LANDING_TABLE)


def fetch_missing_pages(
    warehouse: Warehouse,
    api: OrderApi,
    runs: DataFrame,
    states: DataFrame,
    write_batch: Callable[[Load, DataFrame], None],
    block_pages: int = BLOCK_PAGES,
) -> None:
    """Fetch the pages of ``runs`` missing from ``states``, calling ``write_batch`` per batch."""
    blocks_per_run = 1
    while not (pending := _find_next_pages(runs, states)).isEmpty():
        responses = materialize(
            api.fetch(_plan_page_blocks(pending, states, blocks_per_run, block_pages))
        )
        with warehouse.load() as load:
            new_states, _ = run_concurrently(
                load.spark,
                partial(page_states, responses, api),
                partial(write_batch, load, responses),
            )
        log.info(
            "landed a wave of up to %d pages per run", blocks_per_run * block_pages
        )
        states = states.union(new_states)
        blocks_per_run = min(blocks_per_run, api.connections) * _PREFETCH_GROWTH_FACTOR


def page_states(answers: DataFrame, api: OrderApi) -> DataFrame:
    """Return each page's state: whether pagination continues after it, or why it stops."""
    pages = paging.parse_pages(paging.select_final_bodies(answers, api.retry))
    return materialize(pages.selectExpr(*PAGE_KEY, "page_state"))


def _append_responses(load: Load, answers: DataFrame) -> None:
    load.append(LANDING_TABLE, answers)


def _refetch_failed(
    warehouse: Warehouse, api: OrderApi, states: DataFrame
) -> DataFrame:
    failed = paging.find_scan_stops(paging.walk(states)).where(paging.SCAN_FAILED)
    pages = failed.selectExpr(*RUN_KEY, "array(stop_page) AS page_numbers")
    responses = materialize(api.fetch(pages))
    with warehouse.load() as load:
        load.upsert(LANDING_TABLE, responses)
    return responses


def _plan_page_blocks(
    pending: DataFrame, states: DataFrame, num_blocks: int, block_pages: int
) -> DataFrame:
    """Plan each pending run's next blocks, skipping fetched pages and any past a known last page."""
    offsets = pending.selectExpr(
        "*", f"explode(sequence(0, {num_blocks * block_pages - 1})) AS step"
    )
    pages = offsets.selectExpr(
        "*", "next_page + step AS page_no", f"step DIV {block_pages} AS block"
    )
    return aggregate(
        pages.join(states, PAGE_KEY, "left"),
        [*RUN_KEY, "block"],
        missing="sort_array(collect_list(page_no) FILTER (WHERE page_state IS NULL))",
        last_page="min(page_no) FILTER (WHERE page_state != 'more')",
    ).selectExpr(
        *RUN_KEY,
        "filter(missing, n -> last_page IS NULL OR n < last_page) AS page_numbers",
    )


def _find_next_pages(runs: DataFrame, states: DataFrame) -> DataFrame:
    pending = runs.join(
        paging.find_scan_stops(paging.walk(states)), RUN_KEY, "left"
    ).where("stop_reason IS NULL OR stop_reason = 'absent'")
    return materialize(
        pending.selectExpr(*RUN_KEY, "coalesce(stop_page, 1) AS next_page")
    )
