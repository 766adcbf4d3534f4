"""Tests for string parsing, wall-clock timestamp arithmetic and cleansing rules."""

from datetime import timezone

import pytest
from pyspark.sql import functions as F

from meterlake.feeds import REPORTING_WINDOW, TripWindow
from meterlake.functions import clock, parsing
from meterlake.functions.trips import duration_band
from meterlake.operators.cleansing import cleanse, get_rejected_rows
from meterlake.session import create_local_df, session_settings
from tests.compare import row_multiset
from tests.made_up import at, create_audit_df, trip

# These malformed values are synthetic test data.
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e3",
    "$5",
    "+5",
    "5.",
    ".5",
    "1 2",
    "３",
    "5\n",
    "5f",
]

CASES = {
    parsing.page_number: {
        "18.4": 18.4,
        " -7 ": -7.0,
        "007": 7.0,
        "999999999.5": 999999999.5,
        **dict.fromkeys([*INVALID_NUMBERS, "1,208.15", "1234567890", None]),
    },
    parsing.export_number: {
        "1,208.15": 1208.15,
        "1,,2": 12.0,
        **dict.fromkeys([*INVALID_NUMBERS, ","]),
    },
    parsing.export_count: {
        "2": 2,
        "2.0": 2,
        " 1.9 ": 1,
        "-1.9": -1,
        "-0.5": 0,
        "0.99999999999999999999": 0,
        "1,000": 1000,
        **dict.fromkeys(INVALID_NUMBERS),
    },
    parsing.page_time: {
        "2023-03-12T02:30:00": at("2023-03-12 02:30"),
        " 2024-02-29T23:59:59.125 ": at("2024-02-29 23:59:59.125"),
        "2023-02-29T00:00:00": None,
        "2023-05-01T24:00:00": None,
        "2023-05-01T10:00:60": None,
        "2023-05-01T10:00:00Z": None,
        "2023-05-01T10:00:00.5": None,
        "2023-05-01 10:00:00": None,
        "0000-01-01T00:00:00": None,
        "2023-05-01": None,
    },
    parsing.export_time: {
        "05/09/2023 12:40:07 AM": at("2023-05-09 00:40:07"),
        "05/09/2023 12:40:07 PM": at("2023-05-09 12:40:07"),
        " 05/09/2023 11:59:59 pm ": at("2023-05-09 23:59:59"),
        "03/12/2023 02:30:00 Am": at("2023-03-12 02:30"),
        "10/10/1582 01:00:00 AM": at("1582-10-10 01:00"),
        "02/29/2023 01:00:00 AM": None,
        "13/01/2023 01:00:00 AM": None,
        "00/01/2023 01:00:00 AM": None,
        "05/09/2023 00:40:07 AM": None,
        "05/09/2023 13:40:07 PM": None,
        "5/9/2023 1:40:07 PM": None,
        "05/09/2023 01:40:07": None,
        "junk": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parsers_accept_only_expected_format(spark, parse, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_local_df(
            spark, [(text,) for text in CASES[parse]], "text STRING"
        )
        parsed_df = input_df.repartition(2).select("text", parse(F.col("text")))
        assert dict(parsed_df.collect()) == CASES[parse]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_wall_clock_arithmetic_ignores_session_timezone(spark, zone):
    start, end = map(
        clock.wall_clock, (at("2023-03-12 02:30:00.250"), at("2023-03-12 03:10"))
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            clock.seconds_between(start, end),
            clock.hour_start(start),
            clock.month_label(start),
        )
        assert tuple(result_df.first()) == (2399.75, at("2023-03-12 02:00"), "2023-03")


def test_window_applies_inclusive_bounds_to_pickup_and_dropoff(spark):
    in_window = [
        trip("2023-01-01 00:00"),
        trip("2023-05-31 23:49:59"),
        trip("2023-06-01", minutes=-5),
    ]
    out_of_window = [trip("2022-12-31 23:59:59"), trip("2023-05-31 23:50")]
    out_of_window += [trip(pickup=None), trip(minutes=None)]
    filtered_df = create_audit_df(spark, in_window + out_of_window).filter(
        REPORTING_WINDOW.holds()
    )
    assert row_multiset(filtered_df) == row_multiset(create_audit_df(spark, in_window))


def test_window_rejects_timezone_aware_and_reversed_bounds():
    with pytest.raises(ValueError, match="no zone"):
        TripWindow(at("2023-01-01").replace(tzinfo=timezone.utc), at("2023-02-01"))
    with pytest.raises(ValueError, match="after its end"):
        TripWindow(at("2023-02-01"), at("2023-01-01"))


def test_cleansing_keeps_valid_rows_and_reports_all_rejection_reasons(spark):
    valid_trips = [
        trip(),
        trip(),
        trip(amount=0.0),
        trip(passengers=-1.9),
        trip(vendor=None),
    ]
    expected_rejects = {
        trip(amount=None): "null_amount",
        trip(minutes=0): "zero_duration",
        trip(None): "null_time",
        trip(minutes=-1, amount=-8.0, passengers=None): (
            "negative_amount,null_passengers,reversed_times"
        ),
    }
    audit_df = create_audit_df(spark, [*valid_trips, *expected_rejects])
    assert sorted(row.passenger_count for row in cleanse(audit_df).collect()) == [
        -1,
        1,
        1,
        1,
        1,
    ]
    assert {
        row[1:-1]: row.reasons for row in get_rejected_rows(audit_df).collect()
    } == expected_rejects
    assert row_multiset(cleanse(cleanse(audit_df))) == row_multiset(cleanse(audit_df))


def test_duration_bands_include_lower_bound(spark):
    minutes = [0.01, 4.99, 5, 119.99, 120, 2_000_000]
    bands_df = create_audit_df(
        spark, [trip(minutes=duration) for duration in minutes]
    ).select(duration_band())
    assert [row[0] for row in bands_df.collect()] == [0, 0, 5, 115, 120, 120]
