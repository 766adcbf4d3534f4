"""Trip demand and passenger count reports."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.functions.trips import (
    MAX_PLAUSIBLE_PASSENGERS,
    truncated_passenger_count,
)
from meterlake.operators.aggregates import picked_up_between

MAY = 5


def is_in_month(month: int) -> Column:
    """Return a predicate matching trips picked up in `month` of any year."""
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return F.month(PICKUP) == month


def average_by_hour(trips: DataFrame, column: str) -> DataFrame:
    """Average `column` per pickup hour, sorted by hour. Nulls are ignored; zeros are included."""
    by_hour = trips.groupBy(F.hour(PICKUP).alias("hour"))
    return by_hour.agg(F.avg(column).alias(f"avg_{column}")).orderBy("hour")


def hourly_passengers(trips: DataFrame, month: int = MAY) -> DataFrame:
    """Compute the mean passenger count by hour of day for `month` of any year."""
    return average_by_hour(trips.filter(is_in_month(month)), "passenger_count")


def weekly_demand_grid(clean_trips: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate demand by source, weekday (1 is Monday) and hour over a pickup date range.

    `trips_per_day` divides by all occurrences of that weekday, including dates with no trips.
    """
    day_counts = Counter(
        (start + timedelta(n)).isoweekday() for n in range((end - start).days + 1)
    )
    num_days = F.element_at(
        F.lit([day_counts[day] for day in range(1, 8)]), F.col("weekday")
    )
    return (
        clean_trips.filter(picked_up_between(start, end))
        .groupBy(
            "source",
            (F.weekday(PICKUP) + 1).alias("weekday"),
            F.hour(PICKUP).alias("hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.avg("total_amount").alias("avg_amount"),
        )
        .select(
            "source",
            "weekday",
            "hour",
            "trips",
            (F.col("trips") / num_days).alias("trips_per_day"),
            "avg_passenger_count",
            "avg_amount",
        )
    )


def passenger_mix(audit_trips: DataFrame) -> DataFrame:
    """Count trips in each passenger count bucket per source and vendor."""
    passengers = truncated_passenger_count()
    buckets = {
        "unreported": passengers.isNull(),
        "zero_or_less": passengers <= 0,
        "one": passengers == 1,
        "two": passengers == 2,
        "three_to_eight": passengers.between(3, MAX_PLAUSIBLE_PASSENGERS),
        "over_eight": passengers > MAX_PLAUSIBLE_PASSENGERS,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in buckets.items()]
    return audit_trips.groupBy("source", "vendor_id").agg(
        F.count("*").alias("trips"), *counts
    )
