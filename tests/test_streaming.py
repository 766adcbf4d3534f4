"""Tests that streaming output is independent of micro-batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterlake.feeds import YELLOW
from meterlake.queries import get_duckdb_sql
from meterlake.session import create_local_df
from meterlake.sources.dataset import ARRIVAL_SCHEMA, Dataset
from meterlake.streaming import pages, spells, trips
from meterlake.streaming.runner import Streams, read_landing_stream, replay
from meterlake.tables import silver_table
from tests.faults import crash_after_writes
from tests.made_up import at, create_fetch_log_df, record, trip

JOBS = {
    "stream_silver_trips": (trips.silver_trips, None),
    "stream_gold_vendor_daily": (trips.gold_vendor_daily, trips.LIVE_GOLD),
    "stream_hourly_passengers": (trips.hourly_passengers, trips.HOURLY_PASSENGERS),
    "stream_monthly_revenue": (trips.monthly_revenue, trips.MONTHLY_REVENUE),
    "stream_feed_health": (trips.feed_health, trips.FEED_HEALTH),
    "stream_vendor_activity": (spells.vendor_activity, spells.VENDOR_SESSIONS),
}


@pytest.fixture
def deliver(spark, reopen, tmp_path):
    """Provide a helper that lands rows, runs a job in a reopened lake and returns that lake."""

    def land_and_run(job, df):
        landing_dir = str(tmp_path / "landing")
        runner = Streams(reopen())
        df.write.mode("append").parquet(landing_dir)
        runner.drain(
            job(runner, read_landing_stream(spark, landing_dir, df.schema.toDDL()))
        )
        return runner.lake

    return land_and_run


def arrivals(spark, arrived_at: str, *rows: tuple):
    return create_local_df(
        spark, [(at(arrived_at), "yellow", *row) for row in rows], ARRIVAL_SCHEMA
    )


def test_every_arrival_is_written_to_silver_or_quarantined(spark, lake, datasets):
    arrivals_df = Dataset(spark, datasets["odd"]).arrivals()
    replay(lake, trips.silver_trips, arrivals_df, "arrived_at")
    quarantined_df = lake.read(trips.LIVE_REJECTS).filter("reasons != ''")
    assert (
        lake.read(silver_table(lake)).count() + quarantined_df.count()
        == arrivals_df.count()
    )


def test_trip_lateness_is_independent_of_other_arrivals(spark, deliver):
    job = trips.hourly_passengers
    deliver(job, arrivals(spark, "2023-05-01 12:30", trip("2031-01-01 00:00")))
    deliver(job, arrivals(spark, "2023-05-02 13:00:00", trip("2023-05-01 12:00")))
    lake = deliver(
        job, arrivals(spark, "2023-05-02 13:00:01", trip("2023-05-01 12:59"))
    )
    hourly_counts = (
        lake.read(trips.HOURLY_PASSENGERS).select("hour_start", "trips").collect()
    )
    assert sorted(hourly_counts) == [
        (at("2023-05-01 12:00"), 1),
        (at("2031-01-01 00:00"), 1),
    ]
    assert lake.read(trips.LATE_TRIPS).first().pickup_datetime == at("2023-05-01 12:59")


def test_late_trip_merges_two_sessions(spark, deliver):
    initial_trips = [trip("2023-03-12 01:45"), trip("2023-03-12 02:45")]
    lake = deliver(
        spells.vendor_activity, arrivals(spark, "2023-03-12 04:00", *initial_trips)
    )
    assert lake.read(spells.VENDOR_SESSIONS).count() == 2
    lake = deliver(
        spells.vendor_activity, arrivals(spark, "2023-06-01", trip("2023-03-12 02:15"))
    )
    assert lake.read(spells.VENDOR_SESSIONS).collect() == [
        ("yellow", "1", at("2023-03-12 01:45"), at("2023-03-12 02:45"), 3)
    ]


@pytest.mark.parametrize("writes", [1, 3, 4])
def test_batch_rewrites_only_affected_session_partitions_after_crash(
    spark, deliver, writes
):
    pickups = ("2023-03-01 12:00", "2023-03-02 23:50", "2023-03-09 12:00")
    lake = deliver(
        spells.vendor_activity, arrivals(spark, "2023-03-10", *map(trip, pickups))
    )
    files_before = set(lake.read(spells.VENDOR_SESSIONS).inputFiles())
    late_df = arrivals(spark, "2023-03-11", trip("2023-03-03 00:20"))
    with crash_after_writes(writes, StreamingQueryException):
        deliver(spells.vendor_activity, late_df)
    sessions_df = deliver(spells.vendor_activity, late_df.limit(0)).read(
        spells.VENDOR_SESSIONS
    )
    assert files_before & set(sessions_df.inputFiles()) == {
        file for file in files_before if "03-02" not in file
    }
    assert [row[2:] for row in sessions_df.orderBy("first_pickup").collect()] == [
        (at(pickups[0]), at(pickups[0]), 1),
        (at(pickups[1]), at("2023-03-03 00:20"), 2),
        (at(pickups[2]), at(pickups[2]), 1),
    ]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_page_is_ingested_exactly_once_despite_crashes_and_refetches(
    spark, deliver, writes
):
    first_page, second_page, changed_page = (
        [record(trip(vendor=v))] for v in ("first", "second", "changed")
    )
    deliver(pages.ingest_pages, create_fetch_log_df(spark, [(0, first_page)]))
    next_batch_df = create_fetch_log_df(
        spark, [(0, changed_page), (4, "busy", 503), (4, second_page)]
    )
    with crash_after_writes(writes, StreamingQueryException):
        deliver(pages.ingest_pages, next_batch_df)
    lake = deliver(pages.ingest_pages, create_fetch_log_df(spark, [(4, changed_page)]))
    ingested_rows = lake.read(pages.live_core_table(lake, YELLOW).trips).collect()
    assert sorted(row.vendor_id for row in ingested_rows) == ["first", "second"]
    assert lake.read(pages.unusable_fetches_table(YELLOW)).select("body").collect() == [
        ("busy",)
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = read_landing_stream(spark, str(landing_dir), ARRIVAL_SCHEMA)
    (query,) = trips.gold_vendor_daily(
        Streams(lake, interval="100 milliseconds"), stream_df
    )
    try:
        for expected_total in (1, 2):
            arrivals(spark, "2023-05-01 13:00", trip()).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert lake.read(trips.LIVE_GOLD).first().total_trips == expected_total
    finally:
        query.stop()
