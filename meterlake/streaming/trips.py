"""Streaming jobs that update tables from the live trip feed.

Each job takes the stream of arrivals and returns the queries it started. None sets a watermark:
trips arrive weeks late, and one pickup dated years ahead would cause all others to be dropped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.feeds import DROPOFF, PICKUP, YELLOW
from meterlake.functions.clock import (
    hour_start,
    month_label,
    month_start,
    seconds_between,
)
from meterlake.functions.trips import is_clean, is_rejected
from meterlake.operators.aggregates import count_by_vendor_date
from meterlake.operators.cleansing import cleanse, get_rejected_rows
from meterlake.plans.gold import flag_daily_counts
from meterlake.plans.merge import ingest_delivery
from meterlake.sources.lake import Field, Table
from meterlake.streaming.runner import Streams
from meterlake.tables import (
    GOLD_VENDOR_DAILY,
    REASONS,
    SOURCE,
    TRIP_FIELDS,
    silver_table,
)

_FEED = replace(SOURCE, name="feed")
_TRIPS = Field("trips", "BIGINT", "Number of trips.")
_ARRIVAL_FIELDS = (
    Field("arrived_at", "TIMESTAMP_NTZ", "When the trip was delivered."),
    _FEED,
    *TRIP_FIELDS,
)

LIVE_REJECTS = Table(
    "quarantine",
    "live_rejected_trips",
    "Trips of the live feed that cleansing keeps out of silver, unchanged.",
    (*_ARRIVAL_FIELDS, REASONS),
)

LIVE_GOLD = replace(
    GOLD_VENDOR_DAILY,
    name="live_vendor_daily",
    comment="Clean yellow trips of the live feed alone per vendor and date, busy days flagged.",
)

HOURLY_PASSENGERS = Table(
    "gold",
    "live_hourly_passengers",
    "Clean trips of the live feed per clock hour of their pickup, unless they came too late.",
    (
        _FEED,
        Field("hour_start", "TIMESTAMP_NTZ", "Beginning of the hour."),
        _TRIPS,
        Field("avg_passenger_count", "DOUBLE", "Mean number of people on board."),
    ),
)

LATE_TRIPS = Table(
    "quarantine",
    "live_late_trips",
    "Clean trips that arrived too late for the hourly report, unchanged.",
    _ARRIVAL_FIELDS,
)

MONTHLY_REVENUE = Table(
    "gold",
    "live_monthly_revenue",
    "Revenue of the live feed's clean trips per month, restated as late trips come in.",
    (
        _FEED,
        Field("dropoff_month", "STRING", "Month of the dropoffs, as yyyy-MM."),
        _TRIPS,
        Field("revenue", "DOUBLE", "Sum of the amounts charged."),
        Field(
            "restated_revenue",
            "DOUBLE",
            "Part of it that arrived after the month had ended.",
        ),
        Field(
            "avg_monthly_revenue", "DOUBLE", "Mean revenue over all months of the feed."
        ),
    ),
)

FEED_HEALTH = Table(
    "monitoring",
    "feed_health",
    "What the live feed delivered in each hour, and how much of it was faulty or untimely.",
    (
        _FEED,
        Field("arrival_hour", "TIMESTAMP_NTZ", "Beginning of the hour of delivery."),
        Field("arrived_rows", "BIGINT", "Rows delivered."),
        Field("rejected_rows", "BIGINT", "Rows that fail a cleansing rule."),
        Field("late_rows", "BIGINT", "Rows delivered long after their dropoff."),
        Field("future_rows", "BIGINT", "Rows delivered before their dropoff."),
        Field(
            "max_delay_seconds",
            "DOUBLE",
            "Longest time from a dropoff to its delivery.",
        ),
    ),
)


def silver_trips(streams: Streams, arrivals: DataFrame) -> list[StreamingQuery]:
    """Write valid trips to silver and quarantine the rest with their rejection reasons.

    Each batch is ingested as a delivery, so it also reaches core, gold and the business views.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        ingest_delivery(streams.lake, batch, f"live batch {batch_no}")

    return [
        streams.for_each_batch(silver_table(streams.lake), arrivals, process_batch),
        streams.append_to(LIVE_REJECTS, get_rejected_rows(arrivals)),
    ]


def gold_vendor_daily(streams: Streams, arrivals: DataFrame) -> list[StreamingQuery]:
    """Maintain daily counts of yellow trips and recompute all flags after each batch."""
    counts = count_by_vendor_date(
        cleanse(arrivals.filter(F.col("feed") == YELLOW.name))
    )
    return [streams.keep_current(LIVE_GOLD, counts, flag_daily_counts)]


def hourly_passengers(
    streams: Streams, arrivals: DataFrame, grace_hours: int = 24
) -> list[StreamingQuery]:
    """Aggregate trips and mean passengers per hour, accepting data up to `grace_hours` after it.

    Lateness depends only on a trip's own timestamps, so batch boundaries do not affect it.
    """
    deadline = F.timestamp_add("HOUR", F.lit(grace_hours + 1), hour_start(PICKUP))
    is_late = F.col("arrived_at") > deadline
    hourly_stats = (
        cleanse(arrivals.filter(~is_late))
        .groupBy("feed", hour_start(PICKUP).alias("hour_start"))
        .agg(
            F.count("*").alias("trips"),
            F.avg("passenger_count").alias("avg_passenger_count"),
        )
    )
    return [
        streams.keep_current(HOURLY_PASSENGERS, hourly_stats),
        streams.append_to(LATE_TRIPS, arrivals.filter(is_clean() & is_late)),
    ]


def monthly_revenue(streams: Streams, arrivals: DataFrame) -> list[StreamingQuery]:
    """Maintain each feed's monthly revenue, restated revenue and average monthly revenue."""
    amount = F.col("total_amount")
    is_restated = month_start("arrived_at") > month_start(DROPOFF)
    monthly_totals = (
        cleanse(arrivals)
        .groupBy("feed", month_start(DROPOFF).alias("dropoff_month"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(amount).alias("revenue"),
            F.sum(F.when(is_restated, amount).otherwise(0.0)).alias("restated_revenue"),
        )
    )
    derived_columns = {
        "dropoff_month": month_label("dropoff_month"),
        "avg_monthly_revenue": F.avg("revenue").over(Window.partitionBy("feed")),
    }
    return [
        streams.keep_current(
            MONTHLY_REVENUE, monthly_totals, lambda df: df.withColumns(derived_columns)
        )
    ]


def feed_health(
    streams: Streams, arrivals: DataFrame, late_seconds: float = 3600.0
) -> list[StreamingQuery]:
    """Count each feed's rejected, late and future-dated rows per arrival hour."""
    delay = F.col("delay")
    hourly_stats = (
        arrivals.withColumn("delay", seconds_between(DROPOFF, "arrived_at"))
        .groupBy("feed", hour_start("arrived_at").alias("arrival_hour"))
        .agg(
            F.count("*").alias("arrived_rows"),
            F.count_if(is_rejected()).alias("rejected_rows"),
            F.count_if(delay > late_seconds).alias("late_rows"),
            F.count_if(delay < 0).alias("future_rows"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return [streams.keep_current(FEED_HEALTH, hourly_stats)]
