"""Queries that replay a dataset through the streaming jobs and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.feeds import YELLOW
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake, Table
from meterlake.streaming import pages, spells, trips
from meterlake.streaming.runner import StreamJob, replay
from meterlake.tables import core_table, silver_table


def _replay_arrivals(
    spark: SparkSession, data_dir: str, job: StreamJob, table: Table
) -> DataFrame:
    lake = Lake.scratch(spark)
    replay(lake, job, Dataset(spark, data_dir).arrivals(), order="arrived_at")
    return lake.read(table)


def stream_core_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetched yellow API pages into core, writing each page exactly once."""
    lake = Lake.scratch(spark)
    replay(
        lake,
        pages.ingest_pages,
        Dataset(spark, data_dir).fetches(YELLOW),
        order="fetch_id",
    )
    return lake.read(pages.live_core_table(lake, YELLOW).trips).select(
        *core_table(YELLOW).columns
    )


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into silver, quarantining rejected records."""
    lake = Lake.scratch(spark)
    replay(
        lake,
        trips.silver_trips,
        Dataset(spark, data_dir).arrivals(),
        order="arrived_at",
    )
    return lake.read(silver_table(lake))


def stream_gold_vendor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily gold counts and flags from the stream, with no limit on late data."""
    return _replay_arrivals(spark, data_dir, trips.gold_vendor_daily, trips.LIVE_GOLD)


def stream_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip counts and mean passenger counts, accepting trips up to a day late."""
    return _replay_arrivals(
        spark, data_dir, trips.hourly_passengers, trips.HOURLY_PASSENGERS
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per feed, updating totals as late trips arrive."""
    return _replay_arrivals(
        spark, data_dir, trips.monthly_revenue, trips.MONTHLY_REVENUE
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, late and future-dated trips per feed and arrival hour."""
    return _replay_arrivals(spark, data_dir, trips.feed_health, trips.FEED_HEALTH)


def stream_vendor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vendor's activity, merging sessions when late trips close a gap."""
    return _replay_arrivals(
        spark, data_dir, spells.vendor_activity, spells.VENDOR_SESSIONS
    )
