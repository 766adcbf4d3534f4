"""End-to-end API and CSV export tests using 18 synthetic trips and hand-calculated results."""

import csv
from datetime import date

import pytest

from meterlake.feeds import FEEDS, GREEN, YELLOW
from meterlake.plans.layers import build_layers
from meterlake.queries import reports
from meterlake.reports.analysis import analyze_files
from meterlake.tables import core_table, silver_table
from tests.made_up import paged, trip

TRIPS = {
    YELLOW: [
        trip("2023-01-01 00:00:00", 10, 14.3, 1.0, "1"),
        trip("2022-12-31 23:59:59", 10, 10, 1, "1"),
        trip("2023-05-31 23:29:59", 30, 20, 2, "2"),
        trip("2023-05-31 23:50:00", 15, 30, 4, "2"),
        trip("2023-05-01 00:05:00", 10, 0, 0, "1"),
        trip("2023-05-01 12:05:00", 10, 1234.5, 9, "1"),
        trip("2023-05-01 12:20:00", 10, -5, 1, "1"),
        trip("2023-05-01 12:20:00", 10, None, 2, "1"),
        trip("2023-05-02 08:00:00", 10, 12, None, "2"),
        trip("2023-02-01 09:00:00", 0, 7, 1, "2"),
        trip("2023-02-01 09:00:00", -60, -8, None, "2"),
        trip("2023-03-12 02:30:00", 40, 9, 1, None),
        trip("2023-04-01 10:00:00", 10, 5, 1, "2"),
        trip("2023-04-01 10:00:00", 10, 5, 1, "2"),
        trip("2023-04-01 11:00:00", 10, 5, 1, "2"),
        trip("2023-04-01 12:00:00", 10, 5, 1, "2"),
        trip("2023-04-01 23:55:00", 15, 5, 1, "2"),
    ],
    GREEN: [trip("2023-05-01 00:30:00", 10, 11, 3, "2")],
}
REVENUE = (6, "224.80", "508.01", "-1.00", "1,261.50")
HOURLY_PASSENGERS = [(0, 1.5), (8, None), (12, 4.0), (23, 3.0)]


@pytest.fixture
def export_dir(tmp_path):
    for feed, trips in TRIPS.items():
        with open(tmp_path / f"{feed.name}_export.csv", "w", newline="") as file:
            writer = csv.writer(file)
            common_cols = [
                "VendorID",
                feed.pickup,
                feed.dropoff,
                "total_amount",
                "passenger_count",
            ]
            writer.writerow([*common_cols, f"{feed.name}_only"])
            for vendor, pickup, dropoff, amount, passengers in trips:
                timestamps = [
                    f"{time:%m/%d/%Y %I:%M:%S %p}" for time in (pickup, dropoff)
                ]
                writer.writerow(
                    [vendor, *timestamps, amount and f"{amount:,}", passengers, "x"]
                )
    return tmp_path


def test_api_pages_to_gold(spark, lake):
    gold_df = build_layers(
        lake, {feed: paged(spark, trips, feed) for feed, trips in TRIPS.items()}
    )
    assert lake.read(core_table(YELLOW)).count() == 15
    silver_df = lake.read(silver_table(lake))
    assert silver_df.count() == 11
    assert (
        silver_df.orderBy("pickup_datetime").first().total_amount == 14.300000190734863
    )
    assert list(map(tuple, gold_df.orderBy("trip_date").collect())) == [
        ("1", date(2023, 1, 1), 1, False),
        (None, date(2023, 3, 12), 1, False),
        ("2", date(2023, 4, 1), 5, True),
        ("1", date(2023, 5, 1), 2, False),
        ("2", date(2023, 5, 31), 1, False),
    ]


def test_csv_exports_to_reports(spark, export_dir):
    paths = {feed: str(export_dir / f"{feed.name}_export.csv") for feed in FEEDS}
    analysis = analyze_files(spark, paths)
    assert tuple(analysis.formatted_revenue.first()) == REVENUE
    assert list(map(tuple, analysis.hourly_passengers.collect())) == HOURLY_PASSENGERS


def test_dataset_supports_csv_exports(spark, export_dir):
    assert (
        tuple(reports.monthly_revenue_stats(spark, str(export_dir)).first()) == REVENUE
    )
    assert (
        reports.hourly_passengers(spark, str(export_dir)).collect() == HOURLY_PASSENGERS
    )
    assert reports.hourly_passengers(spark, str(export_dir), month=3).collect() == [
        (2, 1.0)
    ]
