"""Incrementally merge a delivery of trips into all layers without rescanning silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import TRIP_COLUMNS
from meterlake.operators.cleansing import cleanse
from meterlake.operators.joins import join_null_safe
from meterlake.plans.changes import commit_change, apply_pending_changes
from meterlake.plans.staging import staged
from meterlake.sources.lake import Lake
from meterlake.tables import (
    ARRIVED_TRIPS,
    GOLD_CHANGES,
    GOLD_VENDOR_DAILY,
    silver_table,
)

_GOLD_KEY = ("vendor_id", "trip_date")


def ingest_delivery(lake: Lake, new_trips: DataFrame, delivery_id: str) -> None:
    """Add `new_trips` to core, and the clean ones to silver and gold, once per `delivery_id`."""
    if _change_id(delivery_id) in apply_pending_changes(lake):
        return
    delivery_id_col = F.lit(delivery_id).alias("delivery_id")
    tagged_trips = new_trips.select(
        F.col("feed").alias("source"), *TRIP_COLUMNS, delivery_id_col
    )
    lake.replace(staged(ARRIVED_TRIPS), tagged_trips)
    clean_trips = cleanse(lake.read(staged(ARRIVED_TRIPS)))
    silver = lake.read(silver_table(lake))
    commit_change(lake, _change_id(delivery_id), ARRIVED_TRIPS, clean_trips, silver)


def merge_delivery(lake: Lake, new_trips: DataFrame, delivery_id: str) -> DataFrame:
    """Ingest a delivery and return daily gold, labeling each row with the resulting `change`."""
    ingest_delivery(lake, new_trips, delivery_id)
    changes = lake.read(GOLD_CHANGES).filter(
        F.col("change_id") == _change_id(delivery_id)
    )
    gold = lake.read(GOLD_VENDOR_DAILY)
    labeled_gold = join_null_safe(
        gold, changes.select(*_GOLD_KEY, "change"), _GOLD_KEY, "left"
    )
    return labeled_gold.fillna({"change": "unchanged"})


def _change_id(delivery_id: str) -> str:
    return f"delivery {delivery_id}"
