"""Detection of gaps between a vendor's pickups, which indicate outages or missing loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from meterlake.operators.joins import join_null_safe
from meterlake.session import materialize

_VENDOR_KEYS = ("source", "vendor_id")
_BLOCK_SLOTS = 4096


def find_longest_gaps(audit: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each vendor's `top_n` longest gaps between pickups, breaking ties by earliest start.

    When pickups are bucketed into time slots, a gap at least as long as a slot cannot fall inside
    one: it runs from the last pickup of a slot to the first of a later one. The gaps between a
    vendor's daily slots give a lower bound on the length of its `top_n` longest gaps. With that
    bound as the slot width, only each slot's first and last pickup need to be shuffled and sorted.
    """
    pickup_micros = epoch_micros(PICKUP)
    pickups = audit.dropna(subset=PICKUP).select(
        *_VENDOR_KEYS, pickup_micros.alias("first"), pickup_micros.alias("last")
    )
    daily_slots = _aggregate_time_slots(pickups, F.lit(MICROS_PER_DAY))
    nth_gaps = _top_n_gaps(_between(daily_slots), top_n).filter(
        F.col("silence_rank") == top_n
    )
    slot_widths = materialize(nth_gaps.select(*_VENDOR_KEYS, "length"))
    slots = _aggregate_time_slots(
        join_null_safe(pickups, slot_widths, _VENDOR_KEYS, "left"),
        F.coalesce("length", F.lit(1)),
    )

    # Find each vendor's gaps within each block of slots, then between blocks.
    block_width = F.greatest(
        F.try_multiply("width", F.lit(_BLOCK_SLOTS)), F.lit(MICROS_PER_MINUTE)
    )
    gaps_within_blocks = _between(slots, floor_to(F.col("first"), block_width))
    gaps_across_blocks = _between(_aggregate_time_slots(slots, block_width))
    return _top_n_gaps(
        gaps_within_blocks.unionByName(gaps_across_blocks), top_n
    ).select(
        *_VENDOR_KEYS,
        "silence_rank",
        from_epoch_micros(F.col("begins")).alias("silent_from"),
        from_epoch_micros(F.col("begins") + F.col("length")).alias("silent_until"),
        (F.col("length") / MICROS_PER_SECOND).alias("silent_seconds"),
    )


def _aggregate_time_slots(df: DataFrame, width: Column) -> DataFrame:
    """Return the `first` and `last` pickup per vendor and slot of `width` microseconds."""
    slot = floor_to(F.col("first"), width).alias("slot")
    slots = df.groupBy(slot, width.alias("width"), *_VENDOR_KEYS)
    return slots.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _between(slots: DataFrame, *partition_cols: Column) -> DataFrame:
    """Return the gaps between each vendor's consecutive slots, as `begins` and `length`."""
    next_pickup = F.lead("first").over(
        Window.partitionBy(*partition_cols, *_VENDOR_KEYS).orderBy("first")
    )
    length = (next_pickup - F.col("last")).alias("length")
    return slots.select(*_VENDOR_KEYS, F.col("last").alias("begins"), length).dropna(
        subset="length"
    )


def _top_n_gaps(gaps: DataFrame, top_n: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_VENDOR_KEYS).orderBy(F.desc("length"), "begins")
    )
    return gaps.withColumn("silence_rank", rank).filter(F.col("silence_rank") <= top_n)
