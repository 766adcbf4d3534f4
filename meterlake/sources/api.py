"""Download a feed from its paginated HTTP API in parallel on the executors.

The result is a fetch log like the one `meterlake.sources.pages` reads: one row per request,
including failed attempts. The API token never passes through Spark. Each executor reads it from
its own environment and sends it in a header, so it never appears in a query plan, URL or error
message. It is also redacted from any error response that echoes it.
"""

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.errors import ExtractionError, MissingPageError
from meterlake.feeds import Feed, TripWindow
from meterlake.operators.paging import PAGE_SIZE

TOKEN_ENV_VAR = "METERLAKE_API_TOKEN"
DOWNLOAD_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "load_id": pa.int64(),
        "page_offset": pa.int64(),
        "page_limit": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "page_rows": pa.int32(),
    }
)

_TOKEN_HEADER = "X-App-Token"
# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_CLIENT_ERRORS = (408, 429)
# Buffer small responses up to either limit to amortize the overhead of each Arrow batch.
_BATCH_FETCHES, _BATCH_CHARS = 128, 1 << 17


class ApiResponse(NamedTuple):
    """An HTTP response. `status` and `body` are None if no response was received."""

    status: int | None
    body: str | None
    retry_after_seconds: float = 0.0


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send one GET request. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            delay = response.headers.get("Retry-After", "")
            body = response.read().decode("utf-8", "replace")
            return ApiResponse(
                response.status, body, float(delay) if delay.isdecimal() else 0.0
            )
    except (OSError, HTTPException):
        return ApiResponse(None, None)


@dataclass(frozen=True)
class TripApi:
    """API client for a feed, with concurrency, rate limit and retry settings.

    A lane is a task that fetches pages sequentially and sleeps `pause_seconds` between them, so
    `lanes` caps the number of concurrent requests. Failed requests are retried with exponential
    backoff starting at `backoff_seconds`, or after the server's Retry-After delay if that is
    longer. If `cautious` is set, permanent client errors are not retried, and a page with more
    than `page_size` records raises an error.
    """

    feed: Feed
    url: str
    page_size: int = PAGE_SIZE
    lanes: int = 4
    pause_seconds: float = 5.0
    attempts: int = 5
    backoff_seconds: float = 2.0
    timeout_seconds: float = 120.0
    cautious: bool = True
    token_variable: str = TOKEN_ENV_VAR
    transport: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get

    def __post_init__(self) -> None:
        if min(self.page_size, self.lanes, self.attempts) < 1:
            raise ValueError("page_size, lanes and attempts must be positive")

    def page_url(self, window: TripWindow, offset: int | str = "") -> str:
        """Build the URL for one page, ordering by every column so that only identical trips tie.

        The offset is the last parameter, so callers can omit it and append each page's offset.
        """
        feed = self.feed
        tiebreakers = [name for name in feed.required_fields if name != feed.pickup]
        query_params = {
            "$select": ",".join(feed.required_fields),
            "$where": f"{feed.pickup} >= '{window.start.isoformat()}'"
            f" AND {feed.dropoff} <= '{window.end.isoformat()}'",
            "$order": ",".join([feed.pickup, *tiebreakers]),
            "$limit": self.page_size,
            "$offset": offset,
        }
        return self.url + ("&" if "?" in self.url else "?") + urlencode(query_params)

    def download(
        self, spark: SparkSession, window: TripWindow, load_id: int, pages: range
    ) -> DataFrame:
        """Return the fetch log, including `page_rows`, for a zero-based range of a load's pages.

        Every evaluation of the result sends the requests again, so materialize it once.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lane in batch["id"].to_pylist():
                    yield from fetch_lane(self, window, load_id, pages, lane)

        lanes_df = spark.range(0, self.lanes, 1, self.lanes)
        return lanes_df.mapInArrow(fetch_partition, from_arrow_schema(DOWNLOAD_SCHEMA))


def fetch_lane(
    api: TripApi, window: TripWindow, load_id: int, pages: range, lane: int
) -> Iterator[pa.RecordBatch]:
    """Yield one lane's fetch log, requesting every `lanes`-th page until one is partial or missing.

    A missing page is not an error yet, since another lane may find that the load ends before it.
    Small pages are batched together. A large page is flushed and released before the next request.
    """
    buffer, buffered_chars = [], 0
    with suppress(MissingPageError):
        for log_row in fetch_pages(api, window, load_id, pages[lane :: api.lanes]):
            buffer.append(log_row)
            buffered_chars += len(log_row["body"] or "")
            del log_row
            if len(buffer) == _BATCH_FETCHES or buffered_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, DOWNLOAD_SCHEMA)
                buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, DOWNLOAD_SCHEMA)


def fetch_pages(
    api: TripApi, window: TripWindow, load_id: int, pages: range
) -> Iterator[dict]:
    """Fetch `pages` sequentially until one is partial, yielding a log row for each request."""
    url = api.page_url(window)
    for page in pages:
        offset = page * api.page_size
        for attempt, (response, page_rows) in enumerate(
            _request_with_retries(api, url, offset)
        ):
            yield {
                "fetch_id": page * api.attempts + attempt,
                "load_id": load_id,
                "page_offset": offset,
                "page_limit": api.page_size,
                "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "http_status": response.status,
                "body": response.body,
                "page_rows": page_rows,
            }
            del response
        if api.cautious and page_rows > api.page_size:
            raise ExtractionError(
                f"{api.feed.name} feed: the endpoint ignores the page size"
            )
        if page_rows < api.page_size:
            return
        if api.pause_seconds:
            time.sleep(api.pause_seconds)


def _request_with_retries(
    api: TripApi, url: str, offset: int
) -> Iterator[tuple[ApiResponse, int | None]]:
    """Request a page with retries, yielding each response and its record count (None if invalid)."""
    headers = {"Accept": "application/json"}
    if token := os.environ.get(api.token_variable, "").strip():
        # The HTTP client would also reject this token, but would leak it in the error message.
        if not (token.isascii() and token.isprintable()):
            raise ExtractionError(f"{api.token_variable} cannot be sent in a header")
        headers[_TOKEN_HEADER] = token
    for attempt in range(1, api.attempts + 1):
        response = api.transport(f"{url}{offset}", headers, api.timeout_seconds)
        if (page_rows := _count_records(response)) is not None:
            yield response, page_rows
            return
        if token and response.body:
            response = response._replace(body=response.body.replace(token, "<token>"))
        yield response, None
        if attempt == api.attempts or (
            api.cautious and _is_permanent_client_error(response)
        ):
            break
        time.sleep(
            max(response.retry_after_seconds, api.backoff_seconds * 2 ** (attempt - 1))
        )
    raise MissingPageError(
        f"{api.feed.name} feed: no page at offset {offset} after {attempt} attempts; "
        f"the last status was {response.status}"
    )


def _is_permanent_client_error(response: ApiResponse) -> bool:
    return (
        response.status in range(400, 500)
        and response.status not in _TRANSIENT_CLIENT_ERRORS
    )


def _count_records(response: ApiResponse) -> int | None:
    """Return the record count of an HTTP 200 response with a JSON array of objects, else None."""
    if response.status != 200 or response.body is None:
        return None
    try:
        # `int` rejects NaN and Infinity, which are invalid JSON. Only each object's type is kept.
        records = json.loads(response.body, parse_constant=int, object_hook=type)
    except (ValueError, RecursionError):
        return None
    is_valid = isinstance(records, list) and all(record is dict for record in records)
    return len(records) if is_valid else None
