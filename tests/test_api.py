"""Trip API extraction tests. Transports are faked, so no network requests are made."""

import io
import json
import logging
import tracemalloc
from dataclasses import replace
from email.message import Message
from importlib import import_module
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from meterlake.errors import DataQualityError, ExtractionError, MissingPageError
from meterlake.feeds import GREEN, REPORTING_WINDOW, YELLOW
from meterlake.plans.core import LoadReport, missing_pages_table
from meterlake.plans.extract import extract_feed, fetch_log_table
from meterlake.plans.layers import build_from_apis, get_build_status
from meterlake.sources import api
from meterlake.sources.api import (
    TOKEN_ENV_VAR,
    ApiResponse,
    TripApi,
    http_get,
    fetch_lane,
    fetch_pages,
)
from meterlake.sources.recorded import RecordedApi
from meterlake.tables import core_table
from tests.compare import row_multiset
from tests.faults import crash_after_writes
from tests.made_up import create_core_df, create_fetch_log_df, record, trip

URL = "https://trips.invalid/feed.json"
# Dummy value, not a real credential.
TOKEN = "not-a-real-token"
FULL = ApiResponse(200, "[{}, {}]")
SHORT = ApiResponse(200, "[{}]")


def make_fake_transport(
    records: list[dict], overrides: dict[int, ApiResponse] | None = None
):
    def transport(url, headers, timeout):
        params = parse_qs(urlsplit(url).query)
        offset = int(params["$offset"][0])
        limit = int(params["$limit"][0])
        default_response = ApiResponse(
            200, json.dumps(records[offset : offset + limit])
        )
        return (overrides or {}).get(offset, default_response)

    return transport


def make_test_api(transport, **options) -> TripApi:
    options = {
        "page_size": 4,
        "lanes": 3,
        "pause_seconds": 0,
        "backoff_seconds": 0,
        **options,
    }
    return TripApi(YELLOW, URL, transport=transport, **options)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(api.time, "sleep", sleep_durations.append)
    return sleep_durations


def run_pagination(
    responses: list[ApiResponse], requests: list | None = None
) -> list[dict]:
    def transport(*request):
        if requests is not None:
            requests.append(request)
        return responses.pop(0)

    endpoint = TripApi(YELLOW, URL, page_size=2, transport=transport)
    return list(
        fetch_pages(endpoint, REPORTING_WINDOW, load_id=7, pages=range(1, 99, 4))
    )


def test_page_url_includes_columns_window_filter_and_sort_order():
    params = parse_qs(
        urlsplit(TripApi(GREEN, URL + "?v=2").page_url(REPORTING_WINDOW, 100)).query
    )
    assert params["$select"] == [",".join(GREEN.required_fields)]
    assert params["$where"] == [
        "lpep_pickup_datetime >= '2023-01-01T00:00:00' "
        "AND lpep_dropoff_datetime <= '2023-05-31T23:59:59'"
    ]
    sort_columns = params["$order"][0].split(",")
    assert sort_columns[0] == GREEN.pickup and sorted(sort_columns) == sorted(
        GREEN.required_fields
    )
    assert (params["$limit"], params["$offset"], params["v"]) == (
        ["50000"],
        ["100"],
        ["2"],
    )


def test_pagination_throttles_requests_and_stops_at_partial_page(waits):
    fetches = run_pagination([FULL, FULL, SHORT])
    assert [fetch["page_offset"] for fetch in fetches] == [2, 10, 18]
    assert waits == [5.0, 5.0]


def test_pagination_encodes_query_once(waits, monkeypatch):
    endpoint = TripApi(YELLOW, URL, page_size=2)
    requests = []
    urlencode_spy = Mock(wraps=api.urlencode)
    expected = [
        endpoint.page_url(REPORTING_WINDOW, offset) for offset in (2, 10, 10, 18)
    ]
    monkeypatch.setattr(api, "urlencode", urlencode_spy)
    run_pagination([FULL, ApiResponse(503, ""), FULL, SHORT], requests)
    assert [url for url, _, _ in requests] == expected
    assert urlencode_spy.call_count == 1


@pytest.mark.parametrize(
    ("answers", "batch_rows"),
    [
        ([FULL] * 129 + [ApiResponse(200, "[]")], [128, 2]),
        # Synthetic cases: a page that is incomplete on every attempt, and large padded pages.
        (
            [
                FULL,
                FULL,
                ApiResponse(None, None),
                ApiResponse(200, None),
                ApiResponse(200, '[{"cut'),
            ],
            [5],
        ),
        (
            [
                ApiResponse(200, response.body + " " * 200_000)
                for response in (FULL, FULL, SHORT)
            ],
            [1, 1, 1],
        ),
    ],
)
def test_batches_small_responses_without_dropping_any(answers, batch_rows):
    response_iter = iter(answers)
    endpoint = make_test_api(lambda *_: next(response_iter), page_size=2, attempts=3)
    batches = list(
        fetch_lane(endpoint, REPORTING_WINDOW, load_id=1, pages=range(999), lane=0)
    )
    log_rows = [row for batch in batches for row in batch.to_pylist()]
    assert [ApiResponse(row["http_status"], row["body"]) for row in log_rows] == answers
    assert [batch.num_rows for batch in batches] == batch_rows


def test_failures_are_logged_and_retried_with_exponential_backoff(waits):
    failures = [
        ApiResponse(None, None),
        ApiResponse(200, '[{"cut'),
        ApiResponse(429, "", 60),
        ApiResponse(503, ""),
    ]
    fetches = run_pagination([*failures, SHORT])
    assert [fetch["http_status"] for fetch in fetches] == [None, 200, 429, 503, 200]
    assert len({fetch["fetch_id"] for fetch in fetches}) == 5
    assert waits == [2, 4, 60, 16]


@pytest.mark.parametrize(
    ("answers", "message"),
    [
        ([ApiResponse(500, "[]")] * 5, "after 5 attempts"),
        ([ApiResponse(403, "")], "after 1 attempts"),
        ([ApiResponse(200, "[{}, {}, {}]")], "ignores the page size"),
    ],
)
def test_failed_page_fetch_raises_extraction_error(waits, answers, message):
    with pytest.raises(ExtractionError, match=message):
        run_pagination(list(answers))


def test_token_appears_only_in_request_headers(waits, monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, TOKEN)
    requests = []
    fetches = run_pagination(
        [ApiResponse(500, f"cannot look up {TOKEN}"), SHORT], requests
    )
    assert all(
        TOKEN in headers.values() and TOKEN not in url for url, headers, _ in requests
    )
    assert TOKEN not in repr(fetches)


def test_malformed_token_is_rejected_without_leaking_its_value(monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, f"{TOKEN}\nmore")
    with pytest.raises(ExtractionError, match=TOKEN_ENV_VAR) as exc_info:
        run_pagination([SHORT])
    assert TOKEN not in str(exc_info.value)


def test_default_transport_runs_on_executors(lake):
    # A data URL returns its inline content with no HTTP status, so the page counts as missing.
    with pytest.raises(Exception, match="the last status was None"):
        extract_feed(lake, TripApi(YELLOW, "data:,[]", lanes=1, attempts=1), load_id=1)


def test_http_get_converts_errors_to_api_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "30"
    errors = [
        HTTPError(URL, 429, "busy", headers, io.BytesIO(b"slow")),
        URLError("no route"),
    ]

    def fake_urlopen(request, timeout):
        assert (
            request.unredirected_hdrs == {"X-app-token": TOKEN} and not request.headers
        )
        raise errors.pop(0)

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    assert http_get(URL, {"X-App-Token": TOKEN}, 1) == ApiResponse(429, "slow", 30.0)
    assert http_get(URL, {"X-App-Token": TOKEN}, 1) == ApiResponse(None, None)


@pytest.mark.parametrize("count", [0, 8, 23])
def test_extraction_loads_every_trip_once_and_reapplies_window_filter(
    spark, lake, count
):
    trips = [trip(amount=n // 2) for n in range(count)]
    transport = make_fake_transport(
        [record(row) for row in [*trips, trip("2022-01-01")]]
    )
    assert (
        extract_feed(
            lake, make_test_api(transport), load_id=1, batch_pages=4
        ).rows_loaded
        == count
    )
    assert row_multiset(lake.read(core_table(YELLOW))) == row_multiset(
        create_core_df(spark, trips)
    )


def test_failed_extraction_loads_no_rows_and_can_be_retried(lake):
    with pytest.raises(Exception, match="no page at offset"):
        extract_feed(lake, make_test_api(lambda *_: ApiResponse(503, "")), load_id=1)
    assert lake.read(core_table(YELLOW)).isEmpty()
    assert set(
        row_multiset(lake.read(fetch_log_table(YELLOW)).select("http_status"))
    ) == {(503,)}
    extract_feed(lake, make_test_api(make_fake_transport([record(trip())])), load_id=1)
    assert lake.read(core_table(YELLOW)).count() == 1


def test_rerunning_completed_load_skips_fetch_and_append(reopen):
    extract_feed(
        reopen(), make_test_api(make_fake_transport([record(trip())])), load_id=1
    )
    lake = reopen()
    assert (
        extract_feed(
            lake, make_test_api(lambda *_: ApiResponse(403, "")), load_id=1
        ).rows_loaded
        == 0
    )
    assert lake.read(core_table(YELLOW)).count() == 1


@pytest.mark.parametrize("writes", [3, 4, 6])
def test_retry_after_crash_appends_exactly_once_and_preserves_earlier_loads(
    reopen, writes
):
    first_api, second_api = (
        make_test_api(make_fake_transport([record(trip(vendor=name))])) for name in "ab"
    )
    extract_feed(reopen(), first_api, load_id=1)
    with crash_after_writes(writes):
        extract_feed(reopen(), second_api, load_id=2**40)
    assert extract_feed(reopen(), second_api, load_id=2**40).rows_loaded == 1
    assert row_multiset(reopen().read(core_table(YELLOW)).select("vendor_id")) == {
        ("a",): 1,
        ("b",): 1,
    }


@pytest.mark.parametrize("lanes", [1, 2, 4])
def test_early_partial_page_ends_load_regardless_of_parallelism(spark, lake, lanes):
    trips = [trip(amount=n) for n in range(48)]
    records = list(map(record, trips))
    faults = {4: ApiResponse(200, json.dumps(records[4:7])), 24: ApiResponse(503, "")}
    endpoint = make_test_api(make_fake_transport(records, faults), lanes=lanes)
    if lanes > 1:
        with pytest.raises(DataQualityError, match="follow a short page"):
            extract_feed(lake, endpoint, load_id=1, strict=True)
    report = extract_feed(lake, endpoint, load_id=1)
    assert report == LoadReport(7, 2, 0, records_beyond_end={1: 0, 2: 8, 4: 24}[lanes])
    assert row_multiset(lake.read(core_table(YELLOW))) == row_multiset(
        create_core_df(spark, trips[:7])
    )


def test_replay_retries_failures_and_can_end_load_at_missing_page(spark, lake):
    full_page = [record(trip())] * 4
    responses = [
        (0, "", 403),
        (0, "[NaN]"),
        (0, full_page),
        (0, []),
        (4, full_page),
        (8, "", 500),
        (12, full_page),
    ]
    recorded_api = RecordedApi(YELLOW, create_fetch_log_df(spark, responses))
    with pytest.raises(MissingPageError, match="offset 8"):
        extract_feed(lake, recorded_api, load_id=1, accept_missing=True, strict=True)
    report = extract_feed(
        lake, recorded_api, load_id=1, accept_missing=True, batch_pages=2
    )
    assert (report.rows_loaded, report.pages, report.missing_pages) == (8, 2, 1)
    assert lake.read(missing_pages_table(YELLOW)).collect() == [(1, 8)]


def test_replay_uses_bounded_python_memory(spark, lake, monkeypatch):
    # Synthetic page body. A single emoji makes Python store the whole string at 4 bytes per character.
    body = F.concat(F.lit('[{"note": "🚕'), F.repeat(F.lit("x"), 250_000), F.lit('"}]'))
    num_pages = 48 * spark.sparkContext.defaultParallelism
    fetch_log_df = create_fetch_log_df(
        spark, [(offset, "") for offset in range(num_pages)], page_limit=1
    )
    total_peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(fetch_log_df).mapInArrow

    def map_in_arrow_with_tracing(df, func, schema):
        def trace_memory(batches):
            # Import pandas before tracing: Arrow imports it lazily, which uses more memory than the pages.
            import_module("pandas")
            tracemalloc.start()
            yield from func(batches)
            total_peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(type(fetch_log_df), "mapInArrow", map_in_arrow_with_tracing)
    recorded_api = RecordedApi(
        YELLOW, fetch_log_df.repartition(2).withColumn("body", body)
    )
    assert (
        extract_feed(
            lake, recorded_api, 1, accept_missing=True, batch_pages=10**6
        ).pages
        == num_pages
    )
    assert 0 < total_peak_bytes.value < num_pages * 250_000


def test_counts_records_without_retaining_them_in_memory():
    response = ApiResponse(200, json.dumps([record(trip())] * 20_000))
    endpoint = make_test_api(lambda *_: response, page_size=50_000)
    tracemalloc.start()
    (fetch,) = fetch_pages(endpoint, REPORTING_WINDOW, load_id=1, pages=range(2))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert fetch["page_rows"] == 20_000 and peak_bytes < len(response.body) / 4


def test_api_build_stops_on_feed_failure_and_resumes_on_rerun(reopen, caplog):
    yellow_api = make_test_api(make_fake_transport([record(trip())] * 9))
    failing_transport = lambda *_: ApiResponse(403, "")
    green_api = replace(
        yellow_api, feed=GREEN, transport=make_fake_transport([record(trip(), GREEN)])
    )

    def get_status() -> list[tuple]:
        return [row[1:] for row in get_build_status(reopen(), "load 1").collect()]

    with caplog.at_level(logging.INFO, "meterlake"), pytest.raises(
        MissingPageError, match="green"
    ):
        build_from_apis(
            reopen(),
            [yellow_api, replace(green_api, transport=failing_transport)],
            1,
            batch_pages=2,
        )
    assert (
        "2 pages with 8 records" in caplog.text
        and "3 pages with 9 records" in caplog.text
    )
    assert get_status() == [(1, 9), (None, 0), (None, 0), (None, 0)]
    gold_df = build_from_apis(
        reopen(), [replace(yellow_api, transport=failing_transport), green_api], 1
    )
    assert gold_df.first().total_trips == 9 and get_status() == [
        (1, 9),
        (2, 1),
        (2, 10),
        (2, 1),
    ]


def test_restart_fetches_only_batches_not_yet_stored(lake):
    before, after = ([record(trip(vendor=name))] * 14 for name in ("before", "after"))
    with crash_after_writes(3):
        extract_feed(
            lake, make_test_api(make_fake_transport(before)), load_id=1, batch_pages=2
        )
    extract_feed(
        lake, make_test_api(make_fake_transport(after)), load_id=1, batch_pages=2
    )
    vendor_counts = row_multiset(lake.read(core_table(YELLOW)).select("vendor_id"))
    assert vendor_counts == {("before",): 8, ("after",): 6}
