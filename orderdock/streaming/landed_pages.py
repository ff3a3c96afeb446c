"""Update each run's state as its API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.operators.skew import skew_safe_join
from orderdock.operators.upsert import filter_matching_keys
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders import paging
from orderdock.plans.orders.paging import RESPONSE_KEY, RUN_KEY
from orderdock.plans.orders.records import judge_records
from orderdock.plans.orders.scan import count_valid_by_page, compute_run_outcomes
from orderdock.sources.warehouse import Load, Warehouse
from orderdock.streaming.consumer import Consumer

RUN_STATES = "run_states"
ANSWER_COUNTS = "answer_counts"


class LandedPages(Consumer):
    """Marks each run as 'waiting' for its first missing page, or sets its outcome once complete.

    Each response is parsed once and stored as summary counts. A batch recomputes only the affected
    runs from those counts, so pages and attempts may arrive in any order.
    """

    name = "landed-pages"
    reads = "order_pages"

    def __init__(self, warehouse: Warehouse, gate: RejectThreshold = RejectThreshold()):
        super().__init__(warehouse)
        self._gate = gate

    def create_tables(self, load: Load) -> None:
        counts_schema = (
            "shop_id bigint, run_day date, page_no bigint, attempt_no bigint, http_status int, "
            "page_state string, page_records int, valid_rows bigint"
        )
        load.create_if_absent(
            ANSWER_COUNTS, counts_schema, RESPONSE_KEY, partition_by=["run_day"]
        )
        states_schema = (
            "shop_id bigint, run_day date, run_state string, awaited_page bigint, pages bigint, "
            "valid_rows bigint, rejected_rows bigint"
        )
        load.create_if_absent(RUN_STATES, states_schema, RUN_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        responses = stream.selectExpr(*RESPONSE_KEY, "http_status", "body")
        records = paging.explode_records(paging.parse_pages(responses))
        return judge_records(records).selectExpr(
            *RESPONSE_KEY, "http_status", "page_state", "page_records", "is_valid"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return count_valid_by_page(batch, [*RESPONSE_KEY, "http_status"])

    def apply(self, load: Load, batch: DataFrame) -> None:
        # The number of distinct days is bounded, so it is safe to collect them to prune partitions.
        day_filter = F.col("run_day").isin(
            batch.selectExpr("collect_set(run_day)").first()[0]
        )
        existing = filter_matching_keys(
            load.read(ANSWER_COUNTS).where(day_filter), batch, RESPONSE_KEY
        )
        load.append(ANSWER_COUNTS, batch.join(existing, RESPONSE_KEY, "left_anti"))
        affected_runs = batch.select(*RUN_KEY).distinct()
        responses = skew_safe_join(
            load.read(ANSWER_COUNTS).where(day_filter),
            affected_runs,
            RUN_KEY,
            "left_semi",
        )
        runs = compute_run_outcomes(
            paging.walk(paging.select_final_responses(responses), responses), self._gate
        )
        states = runs.selectExpr(
            "*",
            "IF(stop_reason = 'absent', 'waiting', outcome) AS run_state",
            "IF(stop_reason = 'absent', stop_page, NULL) AS awaited_page",
        )
        load.upsert(RUN_STATES, states)
