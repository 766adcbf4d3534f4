"""Read a folder of landed tables, each named `<table>.parquet`, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.feeds import FEEDS, TRIP_COLUMNS, Feed
from meterlake.operators.cleansing import cleanse
from meterlake.operators.conform import conform_and_union_feeds
from meterlake.session import LARGE_VALUE_READ_SETTINGS, scan_with_settings
from meterlake.sources import storage
from meterlake.sources.exports import fleet_trips, read_export
from meterlake.sources.pages import FETCH_SCHEMA
from meterlake.tables import core_fields

_DELIVERED_TRIP_SCHEMA = (
    "feed STRING, vendor_id STRING, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, total_amount FLOAT, passenger_count FLOAT"
)
ARRIVAL_SCHEMA = f"arrived_at TIMESTAMP_NTZ, {_DELIVERED_TRIP_SCHEMA}"
RELOAD_SCHEMA = f"reloaded_at TIMESTAMP_NTZ, {_DELIVERED_TRIP_SCHEMA}"
EXPORT_FILE_SCHEMA = "file_id BIGINT, feed STRING, file_name STRING, csv_text STRING"
LOAD_WINDOW_SCHEMA = (
    "window_id BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class Dataset:
    """Input tables for all jobs. Methods that accept multiple feeds default to all feeds."""

    spark: SparkSession
    folder: str

    def path(self, table: str, suffix: str = "parquet") -> str:
        return f"{self.folder}/{table}.{suffix}"

    def core_path(self, feed: Feed) -> str:
        return self.path(f"{feed.name}_trips")

    def core(self, feed: Feed) -> DataFrame:
        """Read a feed's typed, uncleansed trips written by previous loads."""
        schema = ", ".join(
            f"{column.name} {column.type}" for column in core_fields(feed)
        )
        return self.spark.read.schema(schema).parquet(self.core_path(feed))

    def audit_trips(self, *feeds: Feed) -> DataFrame:
        """Union the feeds' core tables under conformed column names, with `source` first."""
        unioned_df = conform_and_union_feeds(
            {feed: self.core(feed) for feed in feeds or FEEDS}
        )
        return unioned_df.select("source", *TRIP_COLUMNS)

    def clean_trips(self, *feeds: Feed) -> DataFrame:
        """Return the feeds' cleansed trips without writing them to the silver layer."""
        return cleanse(self.audit_trips(*feeds)).select(*TRIP_COLUMNS, "source")

    def fetches(self, feed: Feed) -> DataFrame:
        """Read the log of a feed's API requests and responses."""
        return self._read_bulky(f"{feed.name}_api_pages", FETCH_SCHEMA)

    def all_fetches(self) -> dict[Feed, DataFrame]:
        return {feed: self.fetches(feed) for feed in FEEDS}

    def export(self, feed: Feed) -> DataFrame:
        """Read the all-string `<feed>_export.parquet`, falling back to `<feed>_export.csv`."""
        table = f"{feed.name}_export"
        if storage.exists(self.spark, self.path(table)):
            return self.spark.read.parquet(self.path(table))
        return read_export(self.spark, self.path(table, "csv"))

    def all_exports(self) -> dict[Feed, DataFrame]:
        return {feed: self.export(feed) for feed in FEEDS}

    def exported_trips(self, *feeds: Feed, amount_type: str = "double") -> DataFrame:
        """Return the feeds' exports as typed, uncleansed trips with a `source` column."""
        exports = {feed: self.export(feed) for feed in feeds or FEEDS}
        return fleet_trips(exports, amount_type=amount_type)

    def export_files(self) -> DataFrame:
        """Read raw CSV file contents, one file per row."""
        return self._read_bulky("export_files", EXPORT_FILE_SCHEMA)

    def arrivals(self) -> DataFrame:
        """Read live feed trips with their arrival timestamps."""
        return self._read("trip_arrivals", ARRIVAL_SCHEMA)

    def reloads(self) -> DataFrame:
        """Read trips from full re-extractions of pickup dates."""
        return self._read("trip_reloads", RELOAD_SCHEMA)

    def load_windows(self) -> DataFrame:
        """Read the recurring extraction schedule; `end_date` is a window's last second."""
        return self._read("load_windows", LOAD_WINDOW_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_bulky(self, table: str, schema: str) -> DataFrame:
        path = self.path(table)
        return scan_with_settings(
            self.spark,
            LARGE_VALUE_READ_SETTINGS,
            lambda spark: spark.read.schema(schema).parquet(path),
        )
