"""HTTP transport that sends requests from the executors."""

from __future__ import annotations

import heapq
import logging
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.session import register_pickle_by_value
from martloom.sources.rest import Transport

# Sends one request with a timeout in seconds and returns the status code and body.
Sender = Callable[[urllib.request.Request, float], tuple[int, str | None]]

TIMEOUT_SECONDS = 30
MAX_CONNECTIONS = 16
HTTP_RESPONSE_SCHEMA = (
    "source string, endpoint string, url string, method string, position int, output_file string,"
    " fetched_at timestamp_ntz, http_status bigint, body string"
)


def build_request(row: Mapping) -> urllib.request.Request:
    """Build the HTTP request for a row of ``select_requests``. The secret is read from the sending
    process's environment; if it is not set, the request is sent unauthenticated."""
    if urllib.parse.urlsplit(row["url"] or "").scheme not in ("http", "https"):
        raise ValueError("Not an HTTP address")
    pairs = [(param["key"], param["value"]) for param in row["params"] or [] if param]
    query = urllib.parse.urlencode([pair for pair in pairs if None not in pair])
    separator = "&" if "?" in row["url"] else "?"
    request = urllib.request.Request(
        row["url"] + (separator + query if query else ""),
        headers={"Accept": "application/json"},
        method=row["method"],
    )
    if row["auth_header"]:
        secret = os.environ.get(row["auth_env_var"] or "")
        if secret:
            # Use an unredirected header so that a redirect cannot leak the secret to another host.
            request.add_unredirected_header(
                row["auth_header"], row["auth_prefix"] + secret
            )
        else:
            logging.getLogger(__name__).warning(
                "Secret %s is not set", row["auth_env_var"]
            )
    return request


def send_request(
    request: urllib.request.Request, timeout: float
) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            charset = response.headers.get_content_charset() or "utf-8"
            return response.status, response.read().decode(charset).removeprefix(
                "\N{BOM}"
            )
    except urllib.error.HTTPError as error:
        return error.code, None


def throttle_requests(requests: Iterable[Mapping]) -> Iterator[Mapping]:
    """Yield requests within each source's rate limit, without letting a throttled source block the others."""
    queues: dict[str, deque] = defaultdict(deque)
    for request in requests:
        queues[request["source"]].append(request)
    schedule = [
        (0.0, source_index, queue) for source_index, queue in enumerate(queues.values())
    ]
    while schedule:
        ready_at, source_index, queue = heapq.heappop(schedule)
        if (wait_seconds := ready_at - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        request = queue.popleft()
        if queue:
            rate_limit = request["requests_per_minute"]
            heapq.heappush(
                schedule,
                (
                    time.monotonic() + (60 / rate_limit if rate_limit else 0),
                    source_index,
                    queue,
                ),
            )
        yield request


def http_transport(
    connections: int = MAX_CONNECTIONS,
    timeout: float = TIMEOUT_SECONDS,
    send: Sender = send_request,
) -> Transport:
    """Create a transport that sends at most ``connections`` concurrent requests.

    A source with ``requests_per_minute`` set uses a single connection. A request that cannot be sent
    or times out gets a null status without affecting other requests. Spark resends a task's requests
    when it retries the task, so endpoints must be idempotent.
    """
    register_pickle_by_value(__name__)

    def transport(requests: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(HTTP_RESPONSE_SCHEMA))

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for row in throttle_requests(rows):
                # Emit one response per batch so that a task holds at most one body in memory.
                yield pa.RecordBatch.from_pylist(
                    [_fetch_response(row, send, timeout)], schema
                )

        salt = when(coalesce("requests_per_minute", lit(0)) <= 0, col("position"))
        return requests.repartition(connections, "source", salt).mapInArrow(
            fetch_responses, HTTP_RESPONSE_SCHEMA
        )

    return transport


def _fetch_response(row: Mapping, send: Sender, timeout: float) -> dict:
    try:
        status, body = send(build_request(row), timeout)
    except (OSError, HTTPException, ValueError, LookupError) as error:
        # Log only the exception type: the message may include a header that contains a secret.
        logging.getLogger(__name__).warning(
            "%s failed: %s", row["url"], type(error).__name__
        )
        status, body = None, None
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return {**row, "fetched_at": now, "http_status": status, "body": body}
