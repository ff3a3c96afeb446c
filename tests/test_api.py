"""Tests for order API extraction. URLs, tokens and responses are fake; no server is started."""

from __future__ import annotations

import http.client
from datetime import date
from types import SimpleNamespace

import pytest

from orderdock.plans.orders.extract import LANDING_TABLE, extract_pages, generate_runs
from orderdock.plans.orders.ingest import STAGING, ingest_day
from orderdock.plans.orders.paging import RESPONSE_KEY
from orderdock.plans.orders.scan import evaluate_runs
from orderdock.sources.api import HttpTransport, OrderApi, RetryPolicy
from tests.awkward import make_response, make_page_body, make_record_json
from tests.fake_api import EMPTY_PAGE_BODY, ScriptedApi
from tests.support import create_df, collect_sorted_tuples

RUN_DAY = date(2026, 3, 20)
MORE = make_page_body(["1"], "true")
LAST = make_page_body(["1"])


def walk(*pages):
    delays = []
    script = {
        (1, page_no): responses for page_no, responses in enumerate(pages, start=1)
    }
    return (
        list(
            OrderApi(ScriptedApi(script), sleep=delays.append).walk(
                1, RUN_DAY, range(1, 100)
            )
        ),
        delays,
    )


def test_failures_are_retried_with_exponential_backoff():
    responses, delays = walk(
        [(503, "busy"), TimeoutError(), ConnectionError(), (200, LAST)]
    )
    assert [
        (r["attempt_no"], r["http_status"], r["elapsed_ms"] is None) for r in responses
    ] == [
        (1, 503, False),
        (2, None, False),
        (3, None, True),
        (4, 200, False),
    ]
    assert delays == [1, 2, 4]


def test_pagination_stops_after_five_failed_attempts():
    responses, delays = walk([(200, MORE)], [(401, "no")], [(200, LAST)])
    assert ([r["page_no"] for r in responses], delays) == (
        [1, 2, 2, 2, 2, 2],
        [1, 2, 4, 8],
    )


@pytest.mark.parametrize(
    ("body", "requests"),
    [
        (MORE, 2),
        (make_page_body(["1"], '"false"'), 2),
        (LAST, 1),
        (EMPTY_PAGE_BODY, 1),
        ('{"data":[1]}', 1),
        ('{"data":5,"has_more":true}', 1),
        ("[1]", 1),
        ("{", 1),
        (None, 1),
    ],
)
def test_requests_next_page_only_if_response_has_more(body, requests):
    assert len(walk([(200, body)])[0]) == requests


@pytest.fixture
def connections(monkeypatch):
    opened_connections = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host = host
            self.timeout = timeout
            self.requests = []
            self.closed = False
            opened_connections.append(self)

        def request(self, method, target, headers):
            self.requests.append((method, target, headers["Authorization"]))
            if "page=3" in target:
                raise http.client.BadStatusLine("")

        def getresponse(self):
            return SimpleNamespace(status=200, read='"Tür"'.encode)

        def close(self):
            self.closed = True

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    return opened_connections


def test_transport_sends_bearer_token_and_reuses_connection_until_error(connections):
    transport = HttpTransport("https://shop-{shop_id}.example/v1/", "made-up-token")
    assert [transport.get(7, RUN_DAY, page_no) for page_no in (1, 2)] == [
        (200, '"Tür"')
    ] * 2
    with pytest.raises(ConnectionError):
        transport.get(7, RUN_DAY, 3)
    transport.get(7, RUN_DAY, 4)
    transport.get(8, RUN_DAY, 1)
    first_connection = connections[0]
    assert first_connection.requests[1] == (
        "GET",
        "/v1/orders?page=2&date=2026-03-20",
        "Bearer made-up-token",
    )
    assert [(c.host, c.timeout, len(c.requests), c.closed) for c in connections] == [
        ("shop-7.example", 30, 3, True),
        ("shop-7.example", 30, 1, True),
        ("shop-8.example", 30, 1, False),
    ]
    assert "made-up-token" not in repr(transport)


def test_extraction_fetches_only_missing_pages_for_ingestion(spark, warehouse):
    def make_order_page(shop_id, page_no, has_more="true"):
        return make_page_body(
            [make_record_json(order_id=str(shop_id * 100 + page_no))], has_more
        )

    script = {
        (shop, n): [(200, make_order_page(shop, n))]
        for shop in (1, 2, 3)
        for n in range(1, 8)
    }
    script[1, 5] = [TimeoutError(), (200, make_order_page(1, 5))]
    script[4, 1] = [(500, "down")]
    existing_responses = [
        make_response(make_order_page(9, 1), shop_id=2),
        make_response(make_order_page(9, 3), shop_id=2, page_no=3),
        make_response(make_order_page(8, 1, "false"), shop_id=3),
    ]
    warehouse.rebuild(
        LANDING_TABLE, create_df(spark, LANDING_TABLE, existing_responses), RESPONSE_KEY
    )
    runs_df = generate_runs(spark.range(1, 5).toDF("shop_id"), RUN_DAY, RUN_DAY)

    api = OrderApi(ScriptedApi(script), RetryPolicy(first_wait_s=0), connections=2)
    landing_df = extract_pages(warehouse, api, runs_df, block_pages=2)
    attempts = collect_sorted_tuples(landing_df, "shop_id", "page_no", "attempt_no")
    assert len(attempts) == len(set(attempts))
    assert [a for a in attempts if a[0] > 2] == [
        (3, 1, 1),
        *((4, 1, n) for n in range(1, 6)),
    ]
    rerun_df = extract_pages(warehouse, api, runs_df)
    assert (
        collect_sorted_tuples(rerun_df, "shop_id", "page_no", "attempt_no") == attempts
    )

    ingest_day(warehouse, landing_df, RUN_DAY)
    loaded_order_ids = [
        order_id
        for (order_id,) in collect_sorted_tuples(warehouse.read(STAGING), "order_id")
    ]
    assert loaded_order_ids == [*range(101, 108), 202, *range(204, 208), 801, 901, 903]


def test_failed_run_resumes_after_refetching_failed_page(spark, warehouse):
    failures = [
        make_response("down", attempt_no=n, http_status=500) for n in range(1, 6)
    ]
    warehouse.rebuild(
        LANDING_TABLE,
        create_df(spark, LANDING_TABLE, [*failures, make_response("{", shop_id=2)]),
        RESPONSE_KEY,
    )
    script = {
        (1, 1): [(503, "busy"), (200, MORE)],
        (1, 2): [(200, LAST)],
        (2, 1): [(200, LAST)],
    }
    api = OrderApi(ScriptedApi(script), RetryPolicy(first_wait_s=0), connections=2)
    landing_df = extract_pages(
        warehouse, api, warehouse.read(LANDING_TABLE), refetch_failed=True
    )
    assert collect_sorted_tuples(evaluate_runs(landing_df), "pages", "outcome") == [
        (1, "loaded"),
        (2, "loaded"),
    ]
