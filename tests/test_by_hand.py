"""Audit and report tests on small synthetic inputs, with hand-computed expected results."""

from datetime import date

import pytest

from meterlake.audits import exports, pages, silences, trips, windows
from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.operators.cleansing import cleanse
from meterlake.plans.backfill import diff_reloads
from meterlake.reports import concurrency, occupancy
from meterlake.session import create_local_df
from meterlake.sources.dataset import LOAD_WINDOW_SCHEMA, RELOAD_SCHEMA
from tests.compare import row_multiset
from tests.made_up import at, create_audit_df, create_fetch_log_df, paged, record, trip


def test_page_boundary_ties(spark):
    early = record(trip("2023-05-01 11:00"))
    late = record(trip("2023-05-01 13:00"))
    a, b, c = (record(trip(vendor=vendor, passengers=None)) for vendor in "abc")
    b_uppercase_keys = {key.upper(): value for key, value in b.items()}
    responses = [
        (0, [a, early, b, b]),
        (4, [b_uppercase_keys, c, late, a]),
        (8, [late] * 4),
        (16, [late]),
    ]
    result_df = pages.find_boundary_ties(
        {YELLOW: create_fetch_log_df(spark, responses)}
    )
    assert result_df.collect() == [("yellow", 1, 4, "2023-05-01T12:00:00.000", 3, 3, 2)]


def test_page_schema_drift(spark):
    first_page = [
        {"vendorid": "1", "total_amount": None},
        {"VendorID": "2", "tip": "1"},
    ]
    responses = [
        (0, first_page),
        (0, [{"unseen": "1"}]),
        (4, [{"vendorid": "1"}]),
        (8, []),
    ]
    result_df = pages.detect_schema_drift(
        {YELLOW: create_fetch_log_df(spark, responses)}
    ).filter("source = 'yellow'")
    assert {row.key_name: row[2:] for row in result_df.collect()} == {
        "vendorid": (True, 2, 3, 0),
        "total_amount": (True, 1, 1, 1),
        "tip": (False, 1, 1, 1),
        **dict.fromkeys(
            ["passenger_count", YELLOW.pickup, YELLOW.dropoff], (True, 0, 0, 2)
        ),
    }


def test_window_boundary_losses(spark):
    load_windows = [
        (5, at("2023-01-01"), at("2023-01-07 23:59:59")),
        (6, at("2023-01-08"), at("2023-01-14 23:59:59")),
        (2, at("2023-01-12"), at("2023-01-20 23:59:59")),
    ]
    boundary_trip = trip("2023-01-07 23:55")
    null_dropoff_trip = trip("2023-01-13", minutes=None)
    unaffected_trips = [
        trip("2023-01-14 23:55"),
        trip("2023-01-07 23:49:59"),
        trip("2023-02-01"),
        trip(None),
    ]
    audit_df = create_audit_df(
        spark, [boundary_trip, boundary_trip, null_dropoff_trip, *unaffected_trips]
    )
    result_df = windows.find_boundary_losses(
        audit_df, create_local_df(spark, load_windows, LOAD_WINDOW_SCHEMA)
    )
    assert row_multiset(result_df) == {
        (5, "yellow", *boundary_trip): 2,
        (2, "yellow", *null_dropoff_trip): 1,
    }


def test_peak_concurrent_trips(spark):
    consecutive_trips = [trip("2023-05-01 10:00", 30), trip("2023-05-01 10:30", 30)]
    multi_day_trip = trip("2023-05-01 10:45", 2 * 24 * 60 + 13 * 60 + 15)
    rows = [
        *consecutive_trips,
        multi_day_trip,
        *[trip("2023-05-03 08:00")] * 2,
        *[trip("2023-05-03 09:00")] * 2,
    ]
    result_df = concurrency.daily_peaks(cleanse(create_audit_df(spark, rows)))
    assert sorted(row[1:] for row in result_df.collect()) == [
        (date(2023, 5, 1), 2, at("2023-05-01 10:45")),
        (date(2023, 5, 2), 1, at("2023-05-02 00:00")),
        (date(2023, 5, 3), 3, at("2023-05-03 08:00")),
    ]


def test_hourly_occupancy(spark):
    rows = [
        trip("2023-03-12 01:30", 150, amount=50),
        trip("2023-03-12 02:10", 10, amount=7),
    ]
    result_df = occupancy.hourly_occupancy(cleanse(create_audit_df(spark, rows)))
    assert {row.hour_start.hour: row[2:] for row in result_df.collect()} == {
        1: pytest.approx((1, 1800, 10)),
        2: pytest.approx((2, 4200, 27)),
        3: pytest.approx((1, 3600, 20)),
    }


def test_longest_vendor_activity_gaps(spark):
    minutes = [0, 0, 1, 11, 13, 23, 26, 28, 58]
    rows = [trip(f"2023-05-01 12:{minute:02d}", vendor=None) for minute in minutes] + [
        trip()
    ] * 2
    gaps = (
        silences.find_longest_gaps(create_audit_df(spark, rows))
        .orderBy("silence_rank")
        .collect()
    )
    assert {row.vendor_id for row in gaps} == {None}
    actual = [(row.silent_from.minute, row.silent_seconds) for row in gaps]
    assert actual == [(28, 1800), (1, 600), (13, 600), (23, 180), (11, 120)]


def test_fare_outliers(spark):
    # Q1 and Q3 are the 3rd and 9th values, so the IQR fences are 14 and 28.
    amounts = [13, 14, 20, 20, 21, 21, 21, 22, 22, 28, 29, 29]
    rows = [trip(minutes=14, amount=amount) for amount in amounts] + [
        trip(minutes=15, amount=900)
    ]
    result_df = trips.find_fare_outliers(cleanse(create_audit_df(spark, rows)))
    outliers = row_multiset(
        result_df.select("total_amount", "band_minutes", "q1", "q3")
    )
    assert outliers == {(13, 10, 20, 22): 1, (29, 10, 20, 22): 2}


def test_api_export_reconciliation(spark):
    api_trips = [
        *[trip(amount=14.3)] * 3,
        trip(vendor="", passengers=None),
        trip("2022-05-01"),
    ]
    timestamps = ("05/01/2023 12:00:00 PM", "05/01/2023 12:10:00 PM")
    export_rows = [
        ("1", "1.0", "14.30", *timestamps),
        ("1", "1.5", "14.3", *timestamps),
        (None, "x", "20", *timestamps),
    ]
    export_rows.append(
        ("1", "1", "5", "05/02/2023 01:00:00 AM", "05/02/2023 12:00:00 AM")
    )
    export_df = create_local_df(
        spark, export_rows, ", ".join(f"{n} STRING" for n in YELLOW.required_fields)
    )
    result_df = exports.reconcile_with_api(
        paged(spark, api_trips), export_df, YELLOW, REPORTING_WINDOW
    )
    assert set(row_multiset(result_df)) == {
        (date(2023, 5, 1), 4, 3, 2, 2, 1),
        (date(2023, 5, 2), 0, 1, 0, 0, 1),
    }


def test_reload_diff(spark):
    unchanged = trip(amount=None, vendor=None)
    original = trip(amount=5)
    corrected = trip(amount=6)
    audit_df = create_audit_df(
        spark, [unchanged, original, original, trip("2023-05-02")]
    )
    reloads = [
        ("06-01", trip(amount=99)),
        *(("06-02", row) for row in (unchanged, original, corrected)),
    ]
    rows = [
        (at(f"2023-{day}"), "yellow", *row)
        for day, row in [*reloads, ("06-03", trip(None))]
    ]
    combined_df = audit_df.union(create_audit_df(spark, [original], "green"))
    result_df = diff_reloads(combined_df, create_local_df(spark, rows, RELOAD_SCHEMA))
    assert set(row_multiset(result_df)) == {
        ("yellow", *original, 2, 1),
        ("yellow", *corrected, 0, 1),
    }
