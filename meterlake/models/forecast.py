"""Forecast daily trip counts per vendor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.aggregates import daily_trip_series


def forecast_daily_trips(
    clean_trips: DataFrame, start: date, cutoff: date, end: date
) -> DataFrame:
    """Train on dates in [`start`, `cutoff`) and forecast dates in [`cutoff`, `end`].

    The forecast is the vendor's median for the same weekday, which is robust to outages and one-day
    spikes. Days before a vendor's first trip are excluded. Weekdays with no training history fall
    back to the vendor's median over all days.
    """
    trips = F.col("total_trips")
    day = F.col("trip_date")
    by_vendor = Window.partitionBy("vendor_id")
    by_weekday = Window.partitionBy("vendor_id", F.weekday(day))
    forecast = F.coalesce(
        F.median("learnt").over(by_weekday), F.median("learnt").over(by_vendor)
    )
    return (
        daily_trip_series(clean_trips, start, end)
        .withColumn("started", F.min(F.when(trips > 0, day)).over(by_vendor))
        .withColumn("learnt", F.when((day >= F.col("started")) & (day < cutoff), trips))
        .withColumn("forecast_trips", forecast)
        .filter((F.col("started") < cutoff) & (day >= cutoff))
        .select("vendor_id", day, trips.alias("actual_trips"), "forecast_trips")
    )
