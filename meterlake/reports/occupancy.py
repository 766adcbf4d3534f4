"""Prorate each trip's duration and revenue across the clock hours it spans.

A trip covers part of its first and last hours and all of each hour in between. Full hours are
encoded as start and end deltas and reconstructed with a running sum, so a trip produces at most
three intermediate rows even if it lasts for months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP
from meterlake.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from meterlake.functions.structs import named_struct

_SECONDS_PER_HOUR = MICROS_PER_HOUR // MICROS_PER_SECOND
# Use decimals so that rate deltas cancel exactly in the running sum. With floats, one very large
# amount would leave rounding error in later hours.
_RATE_DECIMAL_TYPE = "decimal(38,16)"
_MEASURES = (
    "part_trips",
    "part_seconds",
    "part_revenue",
    "whole_trips",
    "whole_revenue",
)


def hourly_occupancy(clean_trips: DataFrame) -> DataFrame:
    """Compute overlapping trips, occupied seconds and prorated revenue per source and hour."""
    window = Window.partitionBy("source").orderBy("hour")
    hourly_totals = _hourly_contributions(_sum_by_span(clean_trips)).withColumns(
        {
            "whole_trips": F.sum("whole_trips").over(window),
            "whole_revenue": F.sum("whole_revenue").over(window).cast("double"),
            "next_entry": F.lead("hour").over(window),
        }
    )
    fill_end = F.when(F.col("whole_trips") > 0, F.col("next_entry") - MICROS_PER_HOUR)
    filled_hours = F.sequence(
        "hour", F.coalesce(fill_end, "hour"), F.lit(MICROS_PER_HOUR)
    )

    def partial(measure: str) -> Column:
        return F.when(
            F.col("filled") == F.col("hour"), F.col(f"part_{measure}")
        ).otherwise(0)

    return hourly_totals.withColumn("filled", F.explode(filled_hours)).select(
        "source",
        from_epoch_micros(F.col("filled")).alias("hour_start"),
        (partial("trips") + F.col("whole_trips")).alias("trips"),
        (partial("seconds") + F.col("whole_trips") * _SECONDS_PER_HOUR).alias(
            "occupied_seconds"
        ),
        (partial("revenue") + F.col("whole_revenue")).alias("revenue"),
    )


def _sum_by_span(clean_trips: DataFrame) -> DataFrame:
    """Aggregate trips by source, `first` hour and `last` hour (both in epoch microseconds)."""
    start, end, first_hour, last_hour = map(F.col, ("begins", "ends", "first", "last"))
    overlaps = {
        "first": F.least(end, first_hour + MICROS_PER_HOUR) - start,
        "last": F.when(last_hour > first_hour, end - last_hour),
        "whole": F.when(
            last_hour > first_hour + MICROS_PER_HOUR, MICROS_PER_HOUR
        ).otherwise(0),
    }
    agg_exprs = []
    for name, overlap in overlaps.items():
        revenue = F.col("total_amount") * (overlap / (end - start))
        agg_exprs.append(F.sum(overlap / MICROS_PER_SECOND).alias(f"{name}_seconds"))
        agg_exprs.append(F.sum(revenue).alias(f"{name}_revenue"))
    return (
        clean_trips.withColumns(
            {"begins": epoch_micros(PICKUP), "ends": epoch_micros(DROPOFF)}
        )
        .withColumn("first", floor_to(start, MICROS_PER_HOUR))
        .withColumn("last", floor_to(end - 1, MICROS_PER_HOUR))
        .groupBy("source", "first", "last")
        .agg(F.count("*").alias("trips"), *agg_exprs)
    )


def _hourly_contributions(spans: DataFrame) -> DataFrame:
    """Compute partial-hour totals and full-hour deltas per source and hour."""
    first_hour, last_hour, trips = map(F.col, ("first", "last", "trips"))
    rate = F.col("whole_revenue").cast(_RATE_DECIMAL_TYPE)

    def make_entry(hour: Column, **measures: Column) -> Column:
        return named_struct({"hour": hour, **dict.fromkeys(_MEASURES, 0), **measures})

    def partial_measures(boundary: str) -> dict[str, Column]:
        seconds = F.col(f"{boundary}_seconds")
        revenue = F.col(f"{boundary}_revenue")
        return {"part_trips": trips, "part_seconds": seconds, "part_revenue": revenue}

    entries = F.array(
        make_entry(first_hour, **partial_measures("first")),
        make_entry(first_hour + MICROS_PER_HOUR, whole_trips=trips, whole_revenue=rate),
        make_entry(
            last_hour,
            **partial_measures("last"),
            whole_trips=-trips,
            whole_revenue=-rate,
        ),
    )
    return (
        spans.select(
            "source",
            F.inline(
                F.slice(entries, 1, F.when(last_hour > first_hour, 3).otherwise(1))
            ),
        )
        .groupBy("source", "hour")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
