"""Individual pipeline steps, each applied to a full table.

Use these to debug an unexpected value in gold or a report by inspecting one step's output
without running the rest of the pipeline. Conversion queries return input and output columns
side by side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, FEEDS, GREEN, PICKUP, REPORTING_WINDOW, YELLOW
from meterlake.functions import parsing
from meterlake.functions.clock import date_of
from meterlake.functions.trips import (
    cleansing_rules,
    is_clean,
    is_true,
    truncated_passenger_count,
)
from meterlake.operators import aggregates, conform
from meterlake.reports import demand, revenue
from meterlake.sources import pages
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake
from meterlake.tables import core_table, silver_table

# Reading and writing


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the required fields of every yellow API record as raw strings."""
    fetches = Dataset(spark, data_dir).fetches(YELLOW)
    return pages.summarize_large_pages(fetches, texts=pages.raw_records(YELLOW)).select(
        F.inline("texts")
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the yellow audit files in the catalog and read the table by name."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    return spark.table(lake.declare(core_table(YELLOW), dataset.core_path(YELLOW)))


def create_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the core namespace, register its tables and return their row counts."""
    lake = Lake.scratch(spark)
    dataset = Dataset(spark, data_dir)
    lake.create_layer("core")
    return conform.union_all(
        spark.table(lake.declare(core_table(feed), dataset.core_path(feed))).agg(
            F.lit(core_table(feed).name).alias("table_name"),
            F.count("*").alias("table_rows"),
        )
        for feed in FEEDS
    )


def create_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green audit rows to an external table and read back its Parquet files."""
    lake = Lake.scratch(spark)
    lake.append(core_table(GREEN), Dataset(spark, data_dir).core(GREEN))
    return spark.read.parquet(lake.location(core_table(GREEN)))


def create_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean green trips to a managed table and read it back by name."""
    lake = Lake.scratch(spark)
    lake.append(silver_table(lake), Dataset(spark, data_dir).clean_trips(GREEN))
    return lake.read(silver_table(lake))


# Conforming


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five required columns from the yellow export."""
    return Dataset(spark, data_dir).export(YELLOW).select(*YELLOW.required_fields)


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the green export's columns to the names shared by all feeds."""
    return conform.conform_names(Dataset(spark, data_dir).export(GREEN), GREEN)


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the green audit rows with their source feed."""
    return conform.tag_source(Dataset(spark, data_dir).core(GREEN), GREEN)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the audit rows of both feeds without deduplicating."""
    return Dataset(spark, data_dir).audit_trips()


# Filtering


def filter_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows within the reporting window."""
    return union_feeds(spark, data_dir).filter(REPORTING_WINDOW.holds())


def filter_nonnegative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows that pass the amount cleansing rule."""
    return union_feeds(spark, data_dir).filter(cleansing_rules()["amount"])


def filter_known_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows that pass the passenger count cleansing rule."""
    return union_feeds(spark, data_dir).filter(cleansing_rules()["passengers"])


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows that pass the duration cleansing rule."""
    return union_feeds(spark, data_dir).filter(cleansing_rules()["duration"])


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter clean trips to the yellow feed, which is the input to gold."""
    return conform.filter_by_feed(Dataset(spark, data_dir).clean_trips(), YELLOW)


def filter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported trips picked up in May of any year."""
    return (
        Dataset(spark, data_dir).exported_trips().filter(demand.is_in_month(demand.MAY))
    )


# Aggregating


def count_by_vendor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean yellow trips per vendor and pickup date."""
    return aggregates.count_by_vendor_date(filter_source(spark, data_dir))


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily trip count, the threshold for gold's above-average flag."""
    return aggregates.global_average(
        count_by_vendor_date(spark, data_dir), "total_trips"
    )


def flag_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag above-average daily counts without writing any layer."""
    return aggregates.flag_above_average(
        count_by_vendor_date(spark, data_dir), "total_trips"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily counts by date and vendor, nulls first."""
    return count_by_vendor_date(spark, data_dir).orderBy("trip_date", "vendor_id")


def sum_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the yellow export's amounts by month of year, the input to the revenue statistics."""
    return revenue.sum_by_month(Dataset(spark, data_dir).exported_trips(YELLOW))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the monthly totals as a single numeric row."""
    return aggregates.summary_stats(sum_by_month(spark, data_dir), "total_amount_sum")


def average_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean passenger count by hour of day across all months of the exports."""
    return demand.average_by_hour(
        Dataset(spark, data_dir).exported_trips(), "passenger_count"
    )


# Converting


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed pickup timestamps from the yellow API pages."""
    raw = F.col(YELLOW.pickup)
    records = read_json_records(spark, data_dir)
    return records.select(raw.alias("text"), parsing.page_time(raw).alias(PICKUP))


def cast_wire_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every yellow API record to the core schema, without the reporting window filter."""
    fetches = Dataset(spark, data_dir).fetches(YELLOW)
    return pages.summarize_large_pages(fetches, trips=pages.typed_trips(YELLOW)).select(
        F.inline("trips")
    )


def parse_us_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw (12-hour format) and parsed pickup timestamps from the yellow export."""
    raw = parsing.empty_to_null(F.col(YELLOW.pickup))
    export = Dataset(spark, data_dir).export(YELLOW)
    return export.select(raw.alias("text"), parsing.export_time(raw).alias(PICKUP))


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed passenger counts from the yellow export."""
    raw = parsing.empty_to_null(F.col("passenger_count"))
    export = Dataset(spark, data_dir).export(YELLOW)
    return export.select(
        raw.alias("text"), parsing.export_count(raw).alias("passenger_count")
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed amounts from the yellow export."""
    raw = parsing.empty_to_null(F.col("total_amount"))
    export = Dataset(spark, data_dir).export(YELLOW)
    return export.select(
        raw.alias("text"), parsing.export_number(raw).alias("total_amount")
    )


def widen_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core amount with its silver double value, exposing float32 rounding error."""
    amount = F.col("total_amount")
    return union_feeds(spark, data_dir).select(
        amount, amount.cast("double").alias("widened")
    )


def narrow_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core passenger count with its truncated silver value."""
    return union_feeds(spark, data_dir).select(
        "passenger_count", truncated_passenger_count().alias("whole")
    )


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup timestamp with the trip date that gold groups by."""
    return union_feeds(spark, data_dir).select(
        PICKUP, date_of(PICKUP).alias("trip_date")
    )


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropoff timestamp with the month number used to aggregate revenue."""
    return union_feeds(spark, data_dir).select(DROPOFF, F.month(DROPOFF).alias("month"))


def hour_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup timestamp with the hour used to aggregate passenger counts."""
    return union_feeds(spark, data_dir).select(PICKUP, F.hour(PICKUP).alias("hour"))


def conditional_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag audit rows that pass silver's cleansing rules; a rule that evaluates to null fails."""
    return union_feeds(spark, data_dir).withColumn("is_clean", is_true(is_clean()))


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core amount with the formatted string shown in reports."""
    amount = F.col("total_amount")
    return union_feeds(spark, data_dir).select(
        amount, F.format_number(amount, 2).alias("text")
    )
