"""Compute the gold aggregates from trip counts and update them incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import YELLOW
from meterlake.functions.clock import month_label, month_start
from meterlake.operators.aggregates import count_by_vendor_date, flag_above_average
from meterlake.operators.conform import filter_by_feed
from meterlake.reports.revenue import rollup
from meterlake.tables import GOLD_VENDOR_DAILY

_ROLLUP_MEASURES = ("trips", "passengers", "revenue")


def daily_counts(clean_trips: DataFrame) -> DataFrame:
    """Count yellow trips per vendor and date."""
    return count_by_vendor_date(filter_by_feed(clean_trips, YELLOW))


def flag_daily_counts(counts: DataFrame) -> DataFrame:
    """Build daily gold rows by flagging above-average trip counts per vendor and date."""
    flagged = flag_above_average(counts, "total_trips")
    return flagged.withColumn("total_trips", F.col("total_trips").cast("int"))


def flag_monthly_counts(counts: DataFrame) -> DataFrame:
    """Aggregate daily vendor counts into monthly gold rows and flag above-average totals."""
    by_vendor_month = counts.groupBy(
        "vendor_id", month_start("trip_date").alias("trip_month")
    )
    totals = by_vendor_month.agg(F.sum("total_trips").alias("total_trips"))
    flagged = flag_above_average(totals, "total_trips")
    return flagged.withColumn("trip_month", month_label("trip_month"))


def apply_daily_delta(gold: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a trip `delta` to daily gold, recompute the flags and label each row's `change`."""
    existing = gold.withColumnRenamed("is_above_average", "old_flag")
    merged_counts = (
        existing.withColumn("old_trips", F.col("total_trips"))
        .unionByName(daily_counts(delta), allowMissingColumns=True)
        .groupBy("vendor_id", "trip_date")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.max("old_trips").alias("old_trips"),
            F.max("old_flag").alias("old_flag"),
        )
        .filter("total_trips > 0")
    )
    change_type = (
        F.when(F.col("old_trips").isNull(), "inserted")
        .when(F.col("old_trips") != F.col("total_trips"), "recounted")
        .when(F.col("old_flag") != F.col("is_above_average"), "reflagged")
        .otherwise("unchanged")
    )
    return flag_daily_counts(merged_counts).select(
        *GOLD_VENDOR_DAILY.columns, change_type.alias("change")
    )


def apply_rollup_delta(subtotals: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a trip `delta` to the revenue rollup."""
    return (
        subtotals.unionByName(rollup(delta))
        .groupBy(*(name for name in subtotals.columns if name not in _ROLLUP_MEASURES))
        .agg(*(F.sum(name).alias(name) for name in _ROLLUP_MEASURES))
        .filter("trips > 0")
    )
