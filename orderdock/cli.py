"""Run jobs from a shell or scheduler. Exits with 0 on success, 1 on failure, 2 on a usage error."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdock.functions.days import parse_day
from orderdock.operators.skew import skew_safe_join
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.changes import mirror
from orderdock.plans.maintenance.adhoc import run_sql
from orderdock.plans.marts.publish import build_marts
from orderdock.plans.marts.sessions import rebuild_session_fact
from orderdock.plans.orders import live, paging, recovery
from orderdock.plans.orders.backfill import Backfill
from orderdock.plans.orders.database import ingest_day_to_database
from orderdock.plans.orders.extract import (
    LANDING_TABLE,
    extract_pages,
    page_states,
    generate_runs,
)
from orderdock.plans.orders.ingest import DEAD_LETTERS, ingest_day, read_staged_orders
from orderdock.plans.orders.reports import build_run_report
from orderdock.plans.products import catalogue
from orderdock.plans.products.reports import build_violation_report
from orderdock.registry import CONSUMERS, discover_queries
from orderdock.schemas import TABLES
from orderdock.session import build_session
from orderdock.sources.api import HttpTransport, OrderApi, RetryPolicy
from orderdock.sources.database import BATCH_SIZE, Database
from orderdock.sources.dead_letters import read_dead_letters
from orderdock.sources.scratch import scratch_scope
from orderdock.sources.warehouse import Warehouse
from orderdock.streaming.events import EVENTS
from orderdock.streaming.replay import read_file_stream

log = logging.getLogger("orderdock")


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if missing := [name for name in args.secrets if not os.environ.get(name)]:
        parser.error(f"set these environment variables: {', '.join(missing)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    try:
        with scratch_scope():
            return args.job(build_session(), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch each shop's missing pages for a date range from the API (token in API_KEY)."""
    runs = generate_runs(_get_shops(spark, args), args.first_day, args.last_day)
    responses = extract_pages(
        Warehouse(spark, args.warehouse),
        _create_api_client(args),
        runs,
        args.refetch_failed,
    )
    states = page_states(
        skew_safe_join(responses, runs, paging.RUN_KEY, "left_semi"),
        _create_api_client(args),
    )
    return _report_failures(
        paging.find_scan_stops(paging.walk(states)).where(paging.SCAN_FAILED), args
    )


def _run_fetch_and_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch one day from the API (token in API_KEY) and load it. Fails if any shop's run fails."""
    warehouse = Warehouse(spark, args.warehouse)
    shops = _get_shops(spark, args)
    runs = live.fetch_and_load(
        warehouse,
        _create_api_client(args),
        shops,
        args.day,
        args.loaded_at,
        _gate(args),
    )
    return _report_runs(runs, "exit_code != 0", args)


def _run_retry_failed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Retry the fetch and load for failed runs. Fails unless they all recover."""
    warehouse = Warehouse(spark, args.warehouse)
    runs = live.retry_failed_runs(
        warehouse, _create_api_client(args), args.loaded_at, _gate(args)
    )
    return _report_runs(runs, "NOT recovered", args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one day's orders. Fails if any shop's run fails, but still loads the other shops."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest_args = (
        warehouse,
        _get_live_results(warehouse, args),
        args.day,
        args.loaded_at,
        _gate(args),
    )
    if args.secrets:
        scan = ingest_day_to_database(
            _get_database(spark), *ingest_args, not args.pages, args.batch_size
        )
    else:
        scan = ingest_day(*ingest_args, finished_only=not args.pages)
    return _report_runs(build_run_report(scan.runs), "exit_code != 0", args)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill a date range, resuming where a previous attempt stopped. Lists the failed runs."""
    warehouse = Warehouse(spark, args.warehouse)
    offsets = range(0, (args.last_day - args.first_day).days + 1, args.days_per_step)
    step_starts = [args.first_day + timedelta(days=offset) for offset in offsets]
    responses = _get_live_results(warehouse, args)
    date_range = (args.first_day, args.last_day)
    backfill = Backfill(
        warehouse,
        responses,
        *date_range,
        step_starts,
        _gate(args),
        finished_only=not args.pages,
    )
    return _report_failures(backfill.run(), args)


def _run_refresh_products(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply a product feed, then show the table and its row count. Fails if a load was rejected."""
    feed = spark.read.schema(TABLES["product_feed"]).parquet(args.feed)
    if args.secrets:
        now = datetime.now(timezone.utc)
        listing = catalogue.refresh_in_database(
            _get_database(spark), feed, now, args.batch_size
        )
    else:
        warehouse = Warehouse(spark, args.warehouse)
        catalogue.refresh(warehouse, feed)
        listing = catalogue.list_with_row_count(warehouse.read(catalogue.PRODUCTS))
    listing.show(args.show, truncate=False)
    return _report_failures(build_violation_report(feed), args)


def _run_build_marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the fact tables, customer dimension and failing rows. Fails if a data test fails."""
    warehouse = Warehouse(spark, args.warehouse)
    test_results = build_marts(warehouse)
    if EVENTS in warehouse.snapshot():
        rebuild_session_fact(warehouse, warehouse.read(EVENTS))
    return _report_failures(test_results.where("NOT passed"), args)


def _run_seed_products(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert products from CSV files with the columns id, title and price."""
    catalogue.seed(
        Warehouse(spark, args.warehouse), args.seeds, datetime.now(timezone.utc)
    )
    return 0


def _run_replay_dead_letters(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair the warehouse's dead-letter records and insert the orders that now pass validation."""
    warehouse = Warehouse(spark, args.warehouse)
    dead_letters = read_dead_letters(spark, warehouse.path(DEAD_LETTERS))
    recovery.replay(warehouse, dead_letters).show(args.show, truncate=False)
    return 0


def _run_apply_changes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply a change log to the order mirror, initializing it from the staging table if needed."""
    warehouse = Warehouse(spark, args.warehouse)
    mirror.init_mirror(warehouse, read_staged_orders(warehouse.snapshot()))
    mirror.apply_changes(
        warehouse, spark.read.schema(TABLES["order_changes"]).parquet(args.log)
    )
    return 0


def _run_consumer(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming consumer on the Parquet files that land in a folder."""
    consumer = CONSUMERS[args.name](Warehouse(spark, args.warehouse))
    stream = read_file_stream(
        spark, args.inbox, TABLES[consumer.reads], args.max_batch_bytes
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    consumer.start(stream, args.state_partitions, **trigger).awaitTermination()
    return 0


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run Spark SQL on the published tables. SHOW TABLES lists them."""
    return _output_result(
        run_sql(Warehouse(spark, args.warehouse), args.statement), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a registered query on a dataset folder."""
    return _output_result(discover_queries()[args.name](spark, args.data), args)


def _get_live_results(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.pages:
        return warehouse.spark.read.schema(TABLES[LANDING_TABLE]).parquet(args.pages)
    return live.read_current_responses(warehouse.snapshot())


def _create_api_client(args: argparse.Namespace) -> OrderApi:
    transport = HttpTransport(args.api_url, os.environ["API_KEY"])
    return OrderApi(
        transport, RetryPolicy(first_wait_s=args.first_wait), args.connections
    )


def _get_shops(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.sql(
        "SELECT explode(CAST(:ids AS array<bigint>)) AS shop_id", {"ids": args.shops}
    )


def _get_database(spark: SparkSession) -> Database:
    return Database(spark, os.environ["DATABASE_URL"])


def _gate(args: argparse.Namespace) -> RejectThreshold:
    return RejectThreshold(args.max_reject_rate, args.fail_if_all_rejected)


def _report_runs(
    runs: DataFrame, failure_condition: str, args: argparse.Namespace
) -> int:
    runs.orderBy(F.expr(failure_condition).desc(), *paging.RUN_KEY).show(
        args.show, truncate=False
    )
    return 0 if runs.where(failure_condition).isEmpty() else 1


def _report_failures(failures: DataFrame, args: argparse.Namespace) -> int:
    if failures.isEmpty():
        return 0
    failures.show(args.show, truncate=False)
    return 1


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderdock", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="most rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job, secrets=[])
        if requires_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        return sub

    extract = add_command("extract", _run_extract)
    extract.add_argument(
        "--refetch-failed",
        action="store_true",
        help="ask again for pages at which runs failed",
    )
    fetch = add_command("fetch-and-load", _run_fetch_and_load)
    retry = add_command("retry-failed", _run_retry_failed)
    ingest = add_command("ingest", _run_ingest)
    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument("--days-per-step", type=int, default=7)
    products = add_command(
        "refresh-products", _run_refresh_products, requires_warehouse=False
    )
    products.add_argument("feed", help="Parquet path")
    product_target = products.add_mutually_exclusive_group(required=True)
    product_target.add_argument("--warehouse", help="the warehouse's root folder")

    for sub in (extract, fetch, retry):
        sub.set_defaults(secrets=["API_KEY"])
        sub.add_argument(
            "--api-url", required=True, help="base address; may hold {shop_id}"
        )
        sub.add_argument("--connections", type=int, default=OrderApi.connections)
        sub.add_argument(
            "--first-wait",
            type=float,
            default=RetryPolicy.first_wait_s,
            metavar="SECONDS",
        )
    for sub in (extract, fetch):
        sub.add_argument("--shops", type=int, nargs="+", default=[1])
    for sub in (fetch, ingest):
        sub.add_argument("day", type=_parse_day_arg, help="YYYY-MM-DD")
    for sub in (extract, backfill):
        sub.add_argument("first_day", type=_parse_day_arg, help="YYYY-MM-DD")
        sub.add_argument("last_day", type=_parse_day_arg, help="YYYY-MM-DD")
    for sub in (fetch, retry, ingest):
        sub.add_argument(
            "--loaded-at",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
        )
    for sub in (fetch, retry, ingest, backfill):
        sub.add_argument(
            "--max-reject-rate", type=float, default=RejectThreshold.max_rate
        )
        sub.add_argument("--fail-if-all-rejected", action="store_true")
    for sub in (ingest, backfill):
        sub.add_argument(
            "--pages",
            help="recorded answers as Parquet; default: the fully extracted runs",
        )
    for sub, target in ((ingest, ingest), (products, product_target)):
        sub.add_argument("--batch-size", type=int, default=BATCH_SIZE)
        target.add_argument(
            "--to-database",
            dest="secrets",
            action="append_const",
            const="DATABASE_URL",
            help="load into the database at the JDBC address in DATABASE_URL",
        )

    add_command("build-marts", _run_build_marts)
    add_command("seed-products", _run_seed_products).add_argument(
        "seeds", help="CSV path"
    )
    add_command("replay-dead-letters", _run_replay_dead_letters)
    add_command("apply-changes", _run_apply_changes).add_argument(
        "log", help="Parquet path"
    )

    consume = add_command("consume", _run_consumer)
    consume.add_argument("name", choices=sorted(CONSUMERS))
    consume.add_argument("inbox", help="the folder in which files land")
    consume.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )
    consume.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: the session's",
    )
    consume.add_argument(
        "--max-batch-bytes", type=int, help="default: 128 MiB per partition"
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    query = add_command("query", _run_query, requires_warehouse=False)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="the dataset folder")
    for sub in (sql, query):
        sub.add_argument("--output", help="write all rows to this new Parquet folder")
    return parser
