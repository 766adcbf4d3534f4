"""Tests for single-batch and resumable page loads into core, and for the paged feed reader."""

import json

import pytest
from pyspark.sql import functions as F

from meterlake.audits.loads import check_completeness
from meterlake.audits.pages import UNUSABLE_FETCHES, quarantine_malformed_values
from meterlake.errors import ColumnMismatchError, DataQualityError
from meterlake.feeds import REPORTING_WINDOW, YELLOW, TripWindow
from meterlake.plans.core import LoadReport, load_core, missing_pages_table
from meterlake.plans.paged_core import PagedCore, load_resumably
from meterlake.sources.paged_feed import read_feed
from meterlake.tables import core_table
from tests.compare import row_multiset
from tests.faults import crash_after_writes
from tests.made_up import at, create_core_df, create_fetch_log_df, paged, record, trip

CORE_TABLE = core_table(YELLOW)


def page(*vendors: str) -> list[dict]:
    return [record(trip(vendor=vendor)) for vendor in vendors]


@pytest.mark.parametrize("count", [0, 3, 4, 9])
def test_loads_each_record_exactly_once(spark, lake, count):
    trips = [trip(amount=n // 2) for n in range(count)]
    report = load_core(lake, YELLOW, paged(spark, trips), strict=True)
    assert report == LoadReport(
        rows_loaded=count, pages=count // 4 + 1, missing_pages=0
    )
    assert row_multiset(lake.read(CORE_TABLE)) == row_multiset(
        create_core_df(spark, trips)
    )


def test_core_is_readable_as_parquet_at_custom_location(spark, lake, tmp_path):
    location = str(tmp_path / "elsewhere")
    trips = [trip("2023-02-01"), trip("2023-03-01")]
    february_window = TripWindow(at("2023-02-01"), at("2023-02-28"))
    for _ in range(2):
        load_core(lake, YELLOW, paged(spark, trips), february_window, location=location)
    assert row_multiset(spark.read.parquet(location)) == row_multiset(
        create_core_df(spark, trips[:1] * 2)
    )


def test_loads_earliest_usable_fetch_per_page(spark, lake):
    # The truncated response body is synthetic.
    responses = [
        (0, page("refused"), 500),
        (0, '[{"vend'),
        (0, page("first")),
        (0, page("later")),
    ]
    load_core(lake, YELLOW, create_fetch_log_df(spark, responses), strict=True)
    assert [row.vendor_id for row in lake.read(CORE_TABLE).collect()] == ["first"]


@pytest.mark.parametrize("tail", [",[]] junk", ",null]", ',[{"end": ""}]]'])
def test_loads_retry_when_json_body_has_trailing_data(spark, lake, tail):
    # The corrupted response bodies are synthetic.
    responses = [(0, json.dumps(page("corrupt")) + tail), (0, page("retry"))]
    load_core(lake, YELLOW, create_fetch_log_df(spark, responses))
    assert [row.vendor_id for row in lake.read(CORE_TABLE).collect()] == ["retry"]


def test_accepts_uppercase_extra_and_missing_keys(spark, lake):
    uppercase_record = {
        key.upper(): value for key, value in record(trip(passengers=None)).items()
    }
    load_core(
        lake,
        YELLOW,
        create_fetch_log_df(spark, [(0, [{**uppercase_record, "tip": "2"}])]),
        strict=True,
    )
    assert lake.read(CORE_TABLE).collect() == [trip(passengers=None)]


def test_missing_pages_are_reported(spark, lake):
    fetches_df = create_fetch_log_df(
        spark, [(0, page(*"abcd")), (4, None, None), (4, "{}"), (8, page("e"))]
    )
    assert load_core(lake, YELLOW, fetches_df) == LoadReport(
        rows_loaded=5, pages=2, missing_pages=1
    )
    assert lake.read(missing_pages_table(YELLOW)).collect() == [(1, 4)]


@pytest.mark.parametrize("noted_pages", [2, 100])
def test_tracking_limit_does_not_truncate_missing_pages(
    spark, lake, monkeypatch, noted_pages
):
    monkeypatch.setattr("meterlake.plans.core._NOTED_PAGES", noted_pages)
    failures = [(4 * n, "{}", 200 if n % 4 else 500) for n in [*range(40), 1, 2, 4]]
    report = load_core(
        lake,
        YELLOW,
        create_fetch_log_df(spark, [*failures, (0, page("a")), (4, page("b"))]),
    )
    assert report == LoadReport(rows_loaded=2, pages=2, missing_pages=38)
    missing_pages = lake.read(missing_pages_table(YELLOW)).collect()
    assert sorted(missing_pages) == [(1, 4 * n) for n in range(2, 40)]


def test_reporting_missing_pages_does_not_reread_unusable_body(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(body):
        read_count.add(1)
        return body

    fetches_df = create_fetch_log_df(spark, [(0, page(*"abcd")), (4, "{}")]).withColumn(
        "body", count_reads("body")
    )
    assert load_core(lake, YELLOW, fetches_df).missing_pages == 1
    assert read_count.value == 2


@pytest.mark.parametrize("fault", [(4, "[]", 503), (4, [{"total_amount": "NaN"}])])
def test_strict_load_fails_before_writing(spark, lake, fault):
    load_core(lake, YELLOW, paged(spark, [trip()]))
    with pytest.raises(DataQualityError):
        invalid_df = create_fetch_log_df(spark, [(0, page(*"abcd")), fault])
        load_core(lake, YELLOW, invalid_df, strict=True, replace=True)
    assert lake.read(CORE_TABLE).collect() == [trip()]


@pytest.mark.parametrize("writes", range(1, 7))
def test_load_resumes_after_crash_at_any_write(spark, reopen, writes):
    responses = [(n * 4, page(*[str(n)] * 4)) for n in range(6)]
    fetches_df = create_fetch_log_df(
        spark, [(20, "[]", 429), *responses, (0, page("changed")), (24, [])]
    )
    with crash_after_writes(writes):
        load_resumably(PagedCore(reopen(), YELLOW), fetches_df, batches=3)
    core = PagedCore(reopen(), YELLOW)
    resumed_page_count = load_resumably(core, fetches_df, batches=2)
    assert (resumed_page_count < 7) == (writes >= 3)
    assert load_resumably(core, fetches_df, batches=1) == 0
    stored_rows = (
        core.lake.read(core.trips)
        .select("page_offset", "record_no", "vendor_id")
        .collect()
    )
    assert sorted(stored_rows) == [
        (n * 4, record_no, str(n)) for n in range(6) for record_no in range(1, 5)
    ]


def test_read_feed_stops_after_first_partial_page(spark):
    fetches_df = create_fetch_log_df(
        spark, [(8, page("beyond")), (4, page("e")), (0, page(*"abcd"))]
    )
    scan = read_feed(fetches_df, YELLOW, ["VendorID"], REPORTING_WINDOW)
    assert scan.records.columns == ["load_id", "page_number", "record_no", "vendorid"]
    assert "".join(row.vendorid for row in sorted(scan.records.collect())) == "abcde"
    assert scan.unfinished_loads.isEmpty()


@pytest.mark.parametrize(
    ("answers", "records", "next_page"),
    [
        ([(0, page(*"abcd")), (8, page("e"))], 4, 2),
        ([(4, page("e"))], 0, 1),
        ([(0, None)], 0, 1),
    ],
)
def test_read_feed_stops_at_missing_page(spark, answers, records, next_page):
    fetches_df = create_fetch_log_df(spark, answers)
    scan = read_feed(fetches_df, YELLOW, ["vendorid"], REPORTING_WINDOW)
    assert scan.records.count() == records
    assert scan.unfinished_loads.collect() == [(1, next_page)]
    with pytest.raises(DataQualityError, match=f"resume at {(next_page - 1) * 4}"):
        check_completeness({YELLOW: fetches_df}, strict=True)


def test_read_feed_rejects_columns_outside_feed_schema(spark):
    with pytest.raises(ColumnMismatchError, match="lpep"):
        read_feed(paged(spark, []), YELLOW, ["lpep_pickup_datetime"], REPORTING_WINDOW)


def test_strict_validation_writes_quarantine_before_raising(spark, lake):
    fetches_df = create_fetch_log_df(
        spark, [(0, "busy", 503), (0, [{"Total_Amount": " $5"}])]
    )
    with pytest.raises(DataQualityError, match="1 malformed"):
        quarantine_malformed_values(lake, {YELLOW: fetches_df}, strict=True)
    assert lake.read(UNUSABLE_FETCHES).collect() == [("yellow", 1, 1, 0, 503, "busy")]
