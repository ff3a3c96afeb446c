"""Extract records from recorded runs and determine each run's outcome.

Response bodies are parsed once. The columns needed downstream are materialized in a narrow scratch
table, so the reject threshold check, the dead-letter sink and the load all read the same records
without reparsing JSON.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from orderdock.functions import json
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import lag_value
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders import paging
from orderdock.plans.orders.paging import PAGE_KEY
from orderdock.plans.orders.records import judge_records
from orderdock.schemas import ORDER_FIELDS
from orderdock.sources.scratch import materialize

# Sort key for record arrival order across runs.
ARRIVAL_ORDER = ["run_day", "shop_id", "page_no", "pos"]

_PAGE_METADATA_COLUMNS = ["page_state", "page_records"]

# Caps the number of page ranges collected into one row, however much page sizes vary.
_PAGES_PER_BLOCK = 256


class Scan:
    """Records extracted from API responses, projected to ``select_exprs``.

    The expressions may reference the VARIANT column ``record`` and any columns added by
    ``prepare``. See ``page_records`` for ``deal_out``.
    """

    def __init__(
        self,
        responses: DataFrame,
        *select_exprs: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda records: records,
        deal_out: bool = False,
    ):
        records = prepare(page_records(responses, deal_out))
        self._rows = materialize(
            records.selectExpr(*PAGE_KEY, *_PAGE_METADATA_COLUMNS, "pos", *select_exprs)
        )

    @cached_property
    def runs(self) -> DataFrame:
        """The stop page and stop reason for each run."""
        return materialize(paging.find_scan_stops(paging.walk(self._pages)))

    @property
    def records(self) -> DataFrame:
        """All scanned records, including those from runs that later fail."""
        return self.records_where("true")

    def records_where(self, condition: str, *run_exprs: str) -> DataFrame:
        """Return scanned records matching ``condition``, adding ``run_exprs`` from ``runs``."""
        filtered = self._rows.where(f"pos IS NOT NULL AND ({condition})")
        return paging.filter_scanned_records(filtered, self.runs, *run_exprs)

    def numbered(self, condition: str) -> DataFrame:
        """Return records matching ``condition``, with a one-based ``row_no`` within each run.

        Records are ranked only within their page, then offset by the counts of preceding pages.
        """
        predicate = f"pos IS NOT NULL AND ({condition})"
        rank_in_page = (
            f"row_number() OVER (PARTITION BY {', '.join(PAGE_KEY)} ORDER BY pos)"
        )
        pages = aggregate(
            self._rows, [*PAGE_KEY, "page_state"], counted=f"count_if({predicate})"
        )
        offsets = paging.walk(pages, self._pages, rows_before="counted").where(
            "reached"
        )
        return (
            self._rows.where(predicate)
            .join(offsets.selectExpr(*PAGE_KEY, "rows_before"), PAGE_KEY)
            .selectExpr(*self._rows.columns, f"rows_before + {rank_in_page} AS row_no")
        )

    @property
    def _pages(self) -> DataFrame:
        return self._rows.where("pos IS NULL OR pos = 0").selectExpr(
            *PAGE_KEY, *_PAGE_METADATA_COLUMNS
        )


class OrderScan(Scan):
    """A scan that validates records as orders. Only rejected records retain their JSON text.

    By default, a missing page ends a recorded run without error. Set ``finished_only`` if that page
    may simply not have been fetched yet: the run then has the outcome 'unfinished' and isn't
    loaded.
    """

    def __init__(
        self,
        responses: DataFrame,
        gate: RejectThreshold = RejectThreshold(),
        finished_only: bool = False,
        deal_out: bool = False,
    ):
        validation_columns = ["is_valid", "bad_fields", "error"]
        reject_text = f"IF(is_valid, NULL, {json.json_text('record')}) AS record"
        select_exprs = [*ORDER_FIELDS, *validation_columns, reject_text]
        super().__init__(
            responses, *select_exprs, prepare=judge_records, deal_out=deal_out
        )
        self._gate = gate
        self._finished_only = finished_only

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run; see ``compute_run_outcomes``."""
        # paging.walk reads its input several times, so aggregate the records by page first.
        flagged_pages = paging.walk(
            materialize(count_valid_by_page(self._rows, PAGE_KEY))
        )
        return materialize(
            compute_run_outcomes(flagged_pages, self._gate, self._finished_only)
        )

    @property
    def rejects(self) -> DataFrame:
        return self.records_where("NOT is_valid")

    @property
    def submitted(self) -> DataFrame:
        """Valid records from successful runs, with their arrival-order columns."""
        valid = self._rows.where("is_valid").selectExpr(*ARRIVAL_ORDER, *ORDER_FIELDS)
        return paging.filter_scanned_records(
            valid, self.runs.where("outcome = 'loaded'")
        )


def page_records(responses: DataFrame, deal_out: bool = False) -> DataFrame:
    """Extract records from each page's final response, whether or not a scan reaches the page.

    Bodies are parsed in their input partitions. A date range may span only a few files of a large
    dataset, so ``deal_out`` first repartitions across all cores, which costs far less than parsing.
    """
    bodies = paging.select_final_bodies(responses)
    if deal_out:
        bodies = bodies.repartition(
            responses.sparkSession.sparkContext.defaultParallelism, *PAGE_KEY
        )
    pages = paging.parse_pages(bodies)
    return paging.explode_records(
        pages.selectExpr(*PAGE_KEY, *_PAGE_METADATA_COLUMNS, "data")
    )


def with_row_offsets(pages: DataFrame) -> DataFrame:
    """Return the materialized ``pages`` a scan reaches, with a per-run ``rows_before`` offset.

    Offsets are computed from the metadata columns alone. Most pages have as many records as the
    previous one, so offsets are run-length encoded as ranges of equal-sized pages, making the
    lookup table far smaller than ``pages``.
    """
    block = f"(page_no - 1) DIV {_PAGES_PER_BLOCK} AS block"
    counts = pages.select(*PAGE_KEY, *_PAGE_METADATA_COLUMNS)
    flagged_pages = paging.walk(
        counts, also={"before": lag_value("page_records")}, rows="page_records"
    )
    is_range_start = f"page_no % {_PAGES_PER_BLOCK} = 1 OR page_records != before"
    blocks = aggregate(
        flagged_pages.where("reached"),
        [*paging.RUN_KEY, block],
        last_page="max(page_no)",
        stretches=f"collect_list(struct(page_no, rows)) FILTER (WHERE {is_range_start})",
    )
    containing_range = (
        "array_max(filter(stretches, stretch -> stretch.page_no <= page_no))"
    )
    return (
        skew_safe_join(
            pages.selectExpr("*", block),
            materialize(blocks),
            [*paging.RUN_KEY, "block"],
        )
        .where("page_no >= 1 AND page_no <= last_page")
        .selectExpr(*pages.columns, f"{containing_range} AS own")
        .selectExpr(
            "*", "own.rows + (page_no - own.page_no) * page_records AS rows_before"
        )
        .drop("own")
    )


def count_valid_by_page(validated: DataFrame, page_key: list[str]) -> DataFrame:
    """Aggregate validated records by page, counting ``valid_rows``."""
    return aggregate(
        validated, [*page_key, *_PAGE_METADATA_COLUMNS], valid_rows="count_if(is_valid)"
    )


def evaluate_runs(
    responses: DataFrame, gate: RejectThreshold = RejectThreshold()
) -> DataFrame:
    """Compute the same result as ``OrderScan.runs``, materializing only page counts."""
    pages = materialize(
        count_valid_by_page(judge_records(page_records(responses)), PAGE_KEY)
    )
    return compute_run_outcomes(paging.walk(pages), gate)


def compute_run_outcomes(
    flagged_pages: DataFrame, gate: RejectThreshold, finished_only: bool = False
) -> DataFrame:
    """Compute each run's stop page, page count, outcome, and valid, rejected and loaded rows."""
    counts = paging.find_scan_stops(
        flagged_pages,
        pages=f"count_if(reached AND {paging.PAGE_HAS_RECORDS})",
        valid_rows="sum(IF(reached, valid_rows, 0))",
        rejected_rows="sum(IF(reached, page_records - valid_rows, 0))",
    )
    outcome = f"""CASE
        WHEN {paging.SCAN_FAILED} THEN stop_reason
        WHEN {finished_only} AND stop_reason = 'absent' THEN 'unfinished'
        WHEN {gate.trips("valid_rows", "rejected_rows")} THEN 'gate_failed'
        ELSE 'loaded'
    END"""
    return counts.selectExpr(
        "*",
        f"{outcome} AS outcome",
        "IF(outcome = 'loaded', valid_rows, 0L) AS loaded_rows",
    )
