"""Peak concurrent trips. A trip is active over the half-open interval [pickup, dropoff).

Uses a hierarchical sweep line. Each interval stores its first event time (`begins`), its `net`
change in active trips and its `peak`, assuming no trips are active when it starts. Consecutive
intervals can be merged, so events roll up into minutes and minutes into days in parallel, and no
window partition holds more than one minute of raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP
from meterlake.functions.clock import MICROS_PER_MINUTE, date_of, epoch_micros, floor_to
from meterlake.functions.structs import named_struct


def daily_peaks(clean_trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and when it first occurs, per source and date."""
    pickup_event = named_struct({"begins": F.col(PICKUP), "net": 1})
    dropoff_event = named_struct({"begins": F.col(DROPOFF), "net": -1})
    events = (
        clean_trips.select("source", F.inline(F.array(pickup_event, dropoff_event)))
        .groupBy("source", "begins")
        .agg(F.sum("net").alias("net"))
        .withColumns({"peak": F.col("net"), "peak_at": F.col("begins")})
    )
    minute_bucket = floor_to(epoch_micros("begins"), MICROS_PER_MINUTE)
    daily_intervals = _merge_intervals(
        _merge_intervals(events, minute_bucket), date_of("begins")
    )

    # A day's peak can also occur at midnight, from trips carried over from earlier days.
    window = Window.partitionBy("source").orderBy("begins")
    daily_intervals = daily_intervals.withColumns(
        {
            "closing": F.sum("net").over(window),
            "steady_until": F.lead("begins").over(window),
        }
    )
    intraday_peak = F.col("closing") - F.col("net") + F.col("peak")
    dates = F.sequence(date_of("begins"), date_of(F.coalesce("steady_until", "begins")))
    midnights = F.filter(
        dates.cast("array<timestamp_ntz>"),
        lambda midnight: (midnight > F.col("begins"))
        & (midnight < F.col("steady_until")),
    )
    candidates = F.array_append(
        F.transform(
            midnights,
            lambda ts: named_struct({"peak": F.col("closing"), "peak_at": ts}),
        ),
        named_struct({"peak": intraday_peak, "peak_at": F.col("peak_at")}),
    )
    return (
        daily_intervals.select("source", F.inline(candidates))
        .filter("peak > 0")
        .groupBy("source", date_of("peak_at").alias("service_date"))
        .agg(F.max("peak").alias("peak_trips"), _earliest_peak_time())
    )


def _merge_intervals(intervals: DataFrame, bucket: Column) -> DataFrame:
    """Merge intervals into one per source and time `bucket`."""
    running_window = (
        Window.partitionBy("block", "source")
        .orderBy("begins")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        intervals.withColumn("block", bucket)
        .withColumn(
            "peak", F.sum("net").over(running_window) - F.col("net") + F.col("peak")
        )
        .groupBy("block", "source")
        .agg(
            F.min("begins").alias("begins"),
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
            _earliest_peak_time(),
        )
    )


def _earliest_peak_time() -> Column:
    return F.min_by("peak_at", F.struct(-F.col("peak"), "peak_at")).alias("peak_at")
