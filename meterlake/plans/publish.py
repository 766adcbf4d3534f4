"""Publish silver as partitioned directories for consumers without a catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import SILVER_FIELDS, SOURCE

_MONTH_COMMENT = "Month of the pickups, as yyyy-MM."

# Partition by a copy of `source`, because Spark omits partition columns from the data files.
PUBLISHED_TRIPS = Table(
    "published",
    "trips",
    "Silver's trips in one self-contained folder per feed and pickup month.",
    (
        *SILVER_FIELDS,
        Field("feed", "STRING", "Feed that the folder belongs to.", "source"),
        Field(
            "pickup_month", "STRING", _MONTH_COMMENT, f"left(string(date({PICKUP})), 7)"
        ),
    ),
    partition_by=("feed", "pickup_month"),
    external=True,
)

MANIFEST = Table(
    "published",
    "manifest",
    "What each published folder holds, counted from its files.",
    (
        SOURCE,
        Field("pickup_month", "STRING", _MONTH_COMMENT),
        Field("trips", "BIGINT", "Rows in the folder."),
        Field("revenue", "DOUBLE", "Sum of their amounts."),
        Field("first_pickup", "TIMESTAMP_NTZ", "Earliest pickup in the folder."),
        Field("last_pickup", "TIMESTAMP_NTZ", "Latest pickup in the folder."),
        Field("data_files", "BIGINT", "Files that hold the rows."),
    ),
    external=True,
)


def publish_months(lake: Lake, clean_trips: DataFrame) -> DataFrame:
    """Replace `published/trips/feed=.../pickup_month=...` and its manifest; return the manifest."""
    lake.replace(PUBLISHED_TRIPS, clean_trips)
    file_stats = (
        lake.spark.table(lake.name(PUBLISHED_TRIPS))
        .groupBy(F.col("feed").alias("source"), "pickup_month", "_metadata.file_name")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    manifest = file_stats.groupBy("source", "pickup_month").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.count("*").alias("data_files"),
    )
    lake.replace(MANIFEST, manifest)
    return lake.read(MANIFEST)
