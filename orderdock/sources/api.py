"""Spark source for the order API. Executors fetch blocks of pages and record every response."""

from __future__ import annotations

import http.client
import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from itertools import islice
from typing import Protocol
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderdock.schemas import TABLES

_RESPONSES_PER_BATCH = 256

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy for timeouts, connection errors and non-2xx responses."""

    attempts: int = 5
    first_wait_s: float = 1
    backoff: float = 2

    def waits(self) -> list[float]:
        """Return the delay in seconds before each retry."""
        return [self.first_wait_s * self.backoff**n for n in range(self.attempts - 1)]


class Transport(Protocol):
    """Interface for sending a request. Instances are pickled, so each task uses its own copy."""

    def get(self, shop_id: int, day: date, page_no: int) -> tuple[int, str | None]:
        """Return the status code and body. Raise ``OSError`` if no response is received."""

    def close(self) -> None: ...


@dataclass
class HttpTransport:
    """Send ``GET {base_url}/orders?page=..&date=..`` with a bearer token, using HTTP keep-alive.

    ``base_url`` may contain a ``{shop_id}`` placeholder. Redirects are not followed, to avoid
    leaking the token. ``connect(host, timeout=...)`` overrides the default connection factory,
    for example to use a proxy.
    """

    base_url: str
    token: str = field(repr=False)
    timeout_s: float = 30
    connect: Callable[..., http.client.HTTPConnection] | None = None
    _host: str | None = field(default=None, init=False, repr=False)
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(
                f"expected an http or https address, got {self.base_url!r}"
            )

    def get(self, shop_id: int, day: date, page_no: int) -> tuple[int, str | None]:
        url = urlsplit(self.base_url.replace("{shop_id}", str(shop_id)))
        if self._host != url.netloc:
            self.close()
            is_https = url.scheme == "https"
            default_factory = (
                http.client.HTTPSConnection if is_https else http.client.HTTPConnection
            )
            connect = self.connect or default_factory
            self._host, self._connection = url.netloc, connect(
                url.netloc, timeout=self.timeout_s
            )
        query = urlencode({"page": page_no, "date": day.isoformat()})
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Accept": "application/json",
        }
        try:
            target = f"{url.path.rstrip('/')}/orders?{query}"
            self._connection.request("GET", target, headers=headers)
            response = self._connection.getresponse()
            content = response.read()
        except (OSError, http.client.HTTPException) as error:
            self.close()
            raise error if isinstance(error, OSError) else ConnectionError(error)
        try:
            return response.status, content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return response.status, None

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
        self._host = self._connection = None


@dataclass(frozen=True)
class OrderApi:
    """Order API client that fetches pages with at most ``connections`` concurrent requests."""

    transport: Transport
    retry: RetryPolicy = RetryPolicy()
    connections: int = 8
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, blocks: DataFrame) -> DataFrame:
        """Fetch blocks of (shop_id, run_day, page_numbers) and return one row per request.

        A block stops early at any page that ends pagination. Every action on the result resends
        the requests, so write it once and read it back.
        """
        schema = StructType.fromDDL(TABLES["order_pages"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(self.transport):
                partition_blocks = (
                    block for batch in batches for block in batch.to_pylist()
                )
                responses = (
                    response
                    for block in partition_blocks
                    for response in self.walk(**block)
                )
                while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        columns = ["shop_id", "run_day", "page_numbers"]
        repartitioned_df = blocks.select(*columns).repartition(
            self.connections, *columns
        )
        return repartitioned_df.mapInArrow(fetch_partition, schema)

    def walk(
        self, shop_id: int, run_day: date, page_numbers: Iterable[int]
    ) -> Iterator[dict]:
        """Paginate through one block and yield every response, including failed attempts."""
        for page_no in page_numbers:
            for attempt_no, delay_s in enumerate([0, *self.retry.waits()], start=1):
                if delay_s:
                    self.sleep(delay_s)
                response = self._request(shop_id, run_day, page_no)
                yield {**response, "attempt_no": attempt_no}
                if 200 <= (response["http_status"] or 0) < 300:
                    break
            else:
                return
            if not _has_more_pages(response["body"]):
                return

    def _request(self, shop_id: int, run_day: date, page_no: int) -> dict:
        requested_at = datetime.now(timezone.utc)
        start_time = time.monotonic()
        status, body, connected = None, None, True
        try:
            status, body = self.transport.get(shop_id, run_day, page_no)
        except OSError as error:
            connected = isinstance(error, TimeoutError)
        return {
            "shop_id": shop_id,
            "run_day": run_day,
            "page_no": page_no,
            "requested_at": requested_at,
            "http_status": status,
            "elapsed_ms": (
                round(1000 * (time.monotonic() - start_time)) if connected else None
            ),
            "body": body,
        }


def _has_more_pages(body: str | None) -> bool:
    """Return whether pagination should continue.

    This only avoids unnecessary requests. Spark determines a run's last page from the landed data.
    """
    try:
        envelope = json.loads(body)
        data = envelope["data"]
        has_more = envelope["has_more"]
        return isinstance(data, list) and bool(data and has_more)
    except (TypeError, ValueError, KeyError, RecursionError):
        return False
