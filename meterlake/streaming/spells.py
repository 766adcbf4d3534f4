"""Sessionize vendor activity incrementally by merging each micro-batch into a table.

Sessions never expire, since a trip may arrive years late. They are therefore kept in the table
rather than the state store, and a batch rewrites only the end-date partitions of affected sessions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.feeds import PICKUP
from meterlake.functions import clock
from meterlake.plans.journal import Journal
from meterlake.plans.staging import apply_staged_partitions, stage_partitions
from meterlake.session import cached
from meterlake.sources.lake import Field, Lake, Table
from meterlake.streaming.runner import Streams
from meterlake.tables import SOURCE, VENDOR

VENDOR_SESSIONS = Table(
    "monitoring",
    "vendor_spells",
    "Stretches in which a vendor reported pickups without a long pause.",
    (
        replace(SOURCE, name="feed"),
        VENDOR,
        Field("first_pickup", "TIMESTAMP_NTZ", "Pickup that opens the spell."),
        Field("last_pickup", "TIMESTAMP_NTZ", "Latest pickup of the spell."),
        Field("trips", "BIGINT", "Number of trips."),
        Field("last_date", "DATE", "Date of the latest pickup.", "date(last_pickup)"),
    ),
    partition_by=("last_date",),
)

_VENDOR_KEY = ("feed", "vendor_id")
_STAGED_STEP = "staged"


def vendor_activity(
    streams: Streams, arrivals: DataFrame, max_pause_minutes: int = 30
) -> list[StreamingQuery]:
    """Track each vendor's activity sessions. A late trip that bridges two sessions merges them."""
    lake = streams.lake
    pause = max_pause_minutes * clock.MICROS_PER_MINUTE

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        journal = Journal(lake, f"spells of batch {batch_no}")
        if _STAGED_STEP not in journal.steps():
            _stage_batch(lake, batch, pause)
            journal.record(_STAGED_STEP)
        apply_staged_partitions(lake, VENDOR_SESSIONS)

    pickups = arrivals.filter(F.col(PICKUP).isNotNull()).select(*_VENDOR_KEY, PICKUP)
    return [streams.for_each_batch(VENDOR_SESSIONS, pickups, process_batch)]


def _stage_batch(lake: Lake, pickups: DataFrame, pause: int) -> None:
    # Pickups in the same time bucket of width `pause` always share a session, so a high-volume
    # vendor's trips can be pre-aggregated map-side.
    buckets = pickups.groupBy(
        *_VENDOR_KEY, clock.floor_to(clock.epoch_micros(PICKUP), pause)
    ).agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.count("*").alias("trips"),
    )
    lookback_start = F.timestamp_add("MICROSECOND", F.lit(-pause), F.min(PICKUP))
    first_day = pickups.agg(F.unix_date(clock.date_of(lookback_start))).first()[0]
    existing = lake.spark.table(lake.declare(VENDOR_SESSIONS))
    candidates = existing.filter(
        F.col("last_date") >= F.date_from_unix_date(F.lit(first_day))
    )
    intervals = candidates.unionByName(buckets.select(*VENDOR_SESSIONS.columns), True)
    with cached(_merge_sessions(intervals, pause)) as sessions:
        dates = F.array_append("old_dates", F.col("last_date"))
        affected_partitions = (
            sessions.filter("is_changed")
            .select(F.explode(dates).alias("last_date"))
            .distinct()
        )
        rows = sessions.join(affected_partitions, "last_date", "semi").select(
            *VENDOR_SESSIONS.columns
        )
        stage_partitions(lake, VENDOR_SESSIONS, rows, affected_partitions)


def _merge_sessions(intervals: DataFrame, pause: int) -> DataFrame:
    """Merge sessions at most `pause` microseconds apart. New ones have a null `last_date`."""
    vendor_window = Window.partitionBy(*_VENDOR_KEY).orderBy(
        "first_pickup", "last_date"
    )
    previous_end = F.max("last_pickup").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn(
            "opens", clock.micros_between(previous_end, "first_pickup") > pause
        )
        .withColumn("spell_no", F.count_if("opens").over(running_window))
        .groupBy(*_VENDOR_KEY, "spell_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.collect_set("last_date").alias("old_dates"),
            F.bool_or(F.col("last_date").isNull()).alias("is_changed"),
        )
        .withColumn("last_date", clock.date_of("last_pickup"))
    )
