"""Backfill a date range in resumable batches."""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderdock.functions.days import day_literal, parse_day
from orderdock.operators.aggregate import aggregate
from orderdock.operators.validation import RejectThreshold
from orderdock.parallel import run_concurrently
from orderdock.plans.orders import paging
from orderdock.plans.orders.ingest import (
    INGEST_RUNS,
    STAGING,
    create_order_tables,
    stage_orders,
)
from orderdock.plans.orders.scan import OrderScan
from orderdock.sources.scratch import materialize, scratch_scope
from orderdock.sources.warehouse import Load, Warehouse

PROGRESS = "backfill_progress"

_PROGRESS_SCHEMA = "run_day date, start_no int, loaded_rows bigint, failed_runs bigint, table_rows bigint"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backfill:
    """Loads the recorded days from ``first_day`` to ``last_day``, skipping those already backfilled.

    The result is the same as ingesting day by day, but each batch of days needs only one scan and
    one upsert. A new batch begins at each date in ``step_starts``, and an interruption loses at most
    the current batch. Each batch publishes its orders, run outcomes and progress rows together.
    Batches read the staging table by key, so compaction is deferred to the last batch.
    See ``OrderScan`` for ``finished_only``.
    """

    warehouse: Warehouse
    answers: DataFrame
    first_day: str | date = date.min
    last_day: str | date = date.max
    step_starts: Sequence[str | date] = ()
    gate: RejectThreshold = RejectThreshold()
    finished_only: bool = False

    def run(self) -> DataFrame:
        """Load all pending batches and return the range's failed runs, which need re-ingesting."""
        for days, load in self.steps():
            load.publish()
            log.info("published the orders of %s to %s", days[0], days[-1])
        runs = paging.filter_run_days(
            self.warehouse.read(INGEST_RUNS), self.first_day, self.last_day
        )
        return runs.where("outcome != 'loaded'")

    def steps(self) -> Iterator[tuple[list[date], Load]]:
        """Yield each pending batch, written but unpublished. Publish it before advancing."""
        start_no = self._register_start()
        boundaries = sorted(map(parse_day, self.step_starts))
        pending = self._pending_days()
        for _, batch in groupby(pending, lambda day: bisect_right(boundaries, day)):
            days, load = list(batch), Load(self.warehouse)
            try:
                with scratch_scope():
                    self._write_step(
                        load, days, start_no, is_last=days[-1] == pending[-1]
                    )
            except Exception:
                load.discard()
                raise
            yield days, load

    def _register_start(self) -> int:
        with self.warehouse.load() as load:
            load.create_if_absent(PROGRESS, _PROGRESS_SCHEMA)
            create_order_tables(load)
            start_no = load.state(PROGRESS).get("starts", 0) + 1
            load.record(PROGRESS, starts=start_no)
        return start_no

    def _pending_days(self) -> list[date]:
        """Return the days left to backfill. Safe to collect, as there is at most one row per day."""
        recorded = paging.filter_run_days(
            self.answers, self.first_day, self.last_day
        ).select("run_day")
        completed = self.warehouse.read(PROGRESS)
        pending = recorded.distinct().join(completed, "run_day", "left_anti")
        return sorted(row.run_day for row in pending.collect())

    def _write_step(
        self, load: Load, days: list[date], start_no: int, is_last: bool
    ) -> None:
        responses = self.answers.where(
            f"run_day IN ({', '.join(map(day_literal, days))})"
        )
        scan = OrderScan(responses, self.gate, self.finished_only, deal_out=True)
        orders, rows_before = run_concurrently(
            load.spark,
            partial(stage_orders, load, scan),
            partial(load.row_count, STAGING),
        )
        # Both writes depend on the join with the staging table, so materialize it once.
        orders = materialize(orders)
        progress = _build_progress_rows(scan.runs, orders, rows_before, start_no)
        metrics = Observation()
        run_concurrently(
            load.spark,
            partial(load.upsert, STAGING, orders, defer_fold=not is_last),
            partial(
                load.append,
                PROGRESS,
                progress.observe(metrics, F.max("table_rows").alias("n")),
            ),
        )
        load.record_row_count(STAGING, metrics.get["n"])


def _build_progress_rows(
    runs: DataFrame, orders: DataFrame, rows_before: int, start_no: int
) -> DataFrame:
    """Build one progress row per day in the batch. The unpartitioned window covers only these."""
    daily_totals = aggregate(
        runs,
        ["run_day"],
        loaded_rows="sum(loaded_rows)",
        failed_runs="count_if(outcome != 'loaded')",
    )
    inserts = aggregate(
        orders.where("is_insert"), ["first_day AS run_day"], inserted="count(*)"
    )
    return daily_totals.join(inserts, "run_day", "left").selectExpr(
        "*",
        f"{start_no} AS start_no",
        f"{rows_before}L + sum(coalesce(inserted, 0)) OVER (ORDER BY run_day) AS table_rows",
    )
