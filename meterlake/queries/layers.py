"""Queries that build, maintain and run SQL against the core, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.audits.cleansing import vendor_days_by_layer
from meterlake.feeds import FEEDS, GREEN, REPORTING_WINDOW, YELLOW, Feed
from meterlake.plans import backfill, fill, incremental, layers
from meterlake.plans import sql_layer as business
from meterlake.plans.changes import read_current_core
from meterlake.plans.core import load_core
from meterlake.plans.dictionary import build_data_dictionary
from meterlake.plans.extract import extract_feed
from meterlake.plans.merge import merge_delivery
from meterlake.plans.publish import publish_months
from meterlake.queries._lakes import build_silver_lake
from meterlake.reports.demand import MAY
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake
from meterlake.sources.recorded import RecordedApi
from meterlake.streaming import trips as live
from meterlake.streaming.runner import replay
from meterlake.tables import core_table, layer_tables, silver_table

# Recorded responses are cheap to refetch, so batches can be much larger than for a live API.
_REPLAY_OPTIONS = {"accept_missing": True, "batch_pages": 1_000_000}


def _recorded_apis(spark: SparkSession, data_dir: str) -> list[RecordedApi]:
    return [RecordedApi(feed, Dataset(spark, data_dir).fetches(feed)) for feed in FEEDS]


def _load_core_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    load_core(lake, feed, Dataset(spark, data_dir).fetches(feed), REPORTING_WINDOW)
    return lake.read(core_table(feed))


def core_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yellow API pages into a typed, uncleansed audit table for the reporting window."""
    return _load_core_table(spark, data_dir, YELLOW)


def core_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load green API pages into a typed, uncleansed audit table for the reporting window."""
    return _load_core_table(spark, data_dir, GREEN)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and conform both audit tables into a single silver table."""
    lake = build_silver_lake(spark, data_dir)
    return lake.read(silver_table(lake))


def gold_vendor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips in silver per vendor and day, flagging above-average days."""
    return layers.build_gold(build_silver_lake(spark, data_dir))


def gold_vendor_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per vendor and month, flagging above-average months."""
    trips = Dataset(spark, data_dir).clean_trips(YELLOW)
    return layers.build_monthly_gold(Lake.scratch(spark), trips)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's gold table, with subtotals from vendor level up to fleet level."""
    return layers.build_revenue_rollup(
        Lake.scratch(spark), Dataset(spark, data_dir).clean_trips()
    )


def build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core, silver and gold from both feeds' API pages and return gold."""
    fetches = Dataset(spark, data_dir).all_fetches()
    return layers.build_layers(Lake.scratch(spark), fetches, REPORTING_WINDOW)


def live_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction against recorded API responses and return both core tables."""
    lake = Lake.scratch(spark)
    for api in _recorded_apis(spark, data_dir):
        extract_feed(lake, api, 1, REPORTING_WINDOW, **_REPLAY_OPTIONS)
    return read_current_core(lake)


def live_build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end against both recorded APIs and return gold."""
    apis = _recorded_apis(spark, data_dir)
    return layers.build_from_apis(
        Lake.scratch(spark), apis, 1, REPORTING_WINDOW, **_REPLAY_OPTIONS
    )


def fill_core_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trips missed during pagination from the exports and return both core tables."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    for feed in FEEDS:
        load_core(lake, feed, dataset.fetches(feed), REPORTING_WINDOW)
    fill.fill_core(lake, dataset.all_exports(), REPORTING_WINDOW)
    return fill.read_core_with_origin(lake)


def maintain_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each layer per vendor and day after streaming ingestion and a backfill."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    for feed in FEEDS:
        lake.replace(core_table(feed), dataset.core(feed))
    layers.refine(lake)
    business.create_business_view(lake, YELLOW)
    replay(lake, live.silver_trips, dataset.arrivals(), order="arrived_at")
    backfill.backfill_days(lake, dataset.reloads())
    return vendor_days_by_layer(lake)


def incremental_window_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load yellow trips exactly once and report progress per scheduled window."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    incremental.load_windows(lake, YELLOW, dataset.core(YELLOW), dataset.load_windows())
    return incremental.window_progress(lake, YELLOW)


def replace_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each re-extracted day with its latest reload and return silver."""
    lake = build_silver_lake(spark, data_dir)
    return backfill.backfill_days(lake, Dataset(spark, data_dir).reloads())


def upsert_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly arrived trips into gold and return it with the change to each row."""
    lake = build_silver_lake(spark, data_dir, (YELLOW,))
    layers.build_gold(lake)
    return merge_delivery(
        lake, Dataset(spark, data_dir).arrivals(), delivery_id="trip_arrivals"
    )


def silver_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver partitioned by source and pickup month and return the manifest."""
    return publish_months(Lake.scratch(spark), Dataset(spark, data_dir).clean_trips())


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary for the four layer tables after a load and a reload."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    for _ in ("load", "reload"):
        for feed in FEEDS:
            lake.replace(core_table(feed), dataset.core(feed))
        layers.build_silver(lake)
        layers.build_gold(lake)
    return build_data_dictionary(lake, layer_tables(lake))


def sql_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query on the business view for yellow trips in the reporting window."""
    lake = build_silver_lake(spark, data_dir, (YELLOW,))
    query = f"""
        SELECT * FROM {business.create_business_view(lake, YELLOW)}
        WHERE tpep_pickup_datetime >= :since AND tpep_dropoff_datetime <= :until
    """
    params = {"since": REPORTING_WINDOW.start, "until": REPORTING_WINDOW.end}
    return business.run_sql(lake, query, params)


def sql_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue totals and averages for yellow trips using SQL on silver."""
    return business.monthly_revenue(build_silver_lake(spark, data_dir, (YELLOW,)))


def sql_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean passenger count by hour for yellow trips in May using SQL on silver."""
    return business.hourly_passengers(
        build_silver_lake(spark, data_dir, (YELLOW,)), MAY
    )
