"""Vendor trip volume trends, anomaly alerts and market share reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.functions.clock import month_label, month_start
from meterlake.operators.aggregates import daily_trip_series


def daily_trend(clean_trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return gap-filled daily trip counts per vendor, with trend metrics.

    Adds a 7-day moving average, a running total and a flag for days above the vendor's average.
    """
    vendor_window = Window.partitionBy("vendor_id").orderBy("trip_date")
    full_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_trip_series(clean_trips, start_date, end_date).withColumns(
        {
            "avg_7_days": F.avg("total_trips").over(vendor_window.rowsBetween(-6, 0)),
            "running_trips": F.sum("total_trips").over(vendor_window),
            "is_above_own_average": F.col("total_trips")
            > F.avg("total_trips").over(full_window),
        }
    )


def volume_alerts(
    clean_trips: DataFrame,
    start_date: date,
    end_date: date,
    weeks: int = 4,
    factor: float = 2.0,
    min_difference: float = 4.0,
) -> DataFrame:
    """Return the dates when a vendor's trip count rose or fell by `factor` from its `baseline`.

    The baseline is the vendor's mean for the same weekday over the previous `weeks` weeks, so
    alerts begin that many weeks after `start_date`. Days without trips count as 0, and
    `min_difference` prevents low-volume vendors from triggering an alert every day.
    """
    window = Window.partitionBy("vendor_id").orderBy("trip_date")
    weekly_lags = [
        F.lag("total_trips", 7 * week).over(window) for week in range(1, weeks + 1)
    ]
    trips = F.col("total_trips")
    baseline = F.col("baseline")
    alert = F.when(trips >= baseline * factor, "surge").when(
        trips * factor <= baseline, "drop"
    )
    return (
        daily_trip_series(clean_trips, start_date, end_date)
        .withColumn("baseline", sum(weekly_lags) / weeks)
        .withColumn("alert", alert)
        .filter(
            F.col("alert").isNotNull() & (F.abs(trips - baseline) >= min_difference)
        )
    )


def above_average_streaks(daily_gold: DataFrame) -> DataFrame:
    """Return each vendor's streaks of consecutive above-average days in the daily gold table."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("vendor_id").orderBy("trip_date")
    )
    return (
        daily_gold.filter("is_above_average")
        .withColumn("run", F.date_sub("trip_date", row_number))
        .groupBy("vendor_id", "run")
        .agg(
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("total_trips").alias("trips"),
        )
        .drop("run")
    )


def market_share(clean_trips: DataFrame) -> DataFrame:
    """Return each vendor's trip share, revenue share and trip rank per source and pickup month."""
    market_window = Window.partitionBy("source", "pickup_month")
    return (
        clean_trips.groupBy(
            "source", month_start(PICKUP).alias("pickup_month"), "vendor_id"
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("pickup_month", month_label("pickup_month"))
        .withColumns(
            {
                "trip_share": F.col("trips") / F.sum("trips").over(market_window),
                "revenue_share": F.try_divide(
                    "revenue", F.sum("revenue").over(market_window)
                ),
                "trip_rank": F.rank().over(market_window.orderBy(F.desc("trips"))),
            }
        )
    )
