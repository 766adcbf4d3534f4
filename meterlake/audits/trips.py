"""Trip anomaly checks: duplicates, reversals, implausible passenger counts and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP, TRIP_COLUMNS
from meterlake.functions.trips import MAX_PLAUSIBLE_PASSENGERS, duration_band, is_clean
from meterlake.operators.joins import join_null_safe
from meterlake.operators.quantiles import exact_percentiles
from meterlake.session import materialize

_VENDOR_KEYS = ("source", "vendor_id")


def find_duplicate_rows(audit: DataFrame) -> DataFrame:
    """Find exact duplicate rows, a sign of a repeated load, and count their `copies`."""
    row_counts = audit.groupBy("source", *TRIP_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return row_counts.filter("copies > 1")


def find_over_capacity_trips(
    clean_trips: DataFrame, max_passengers: int = MAX_PLAUSIBLE_PASSENGERS
) -> DataFrame:
    """Find trips that exceed `max_passengers`, with each vendor's rate of such trips."""
    is_over_capacity = F.col("passenger_count") > max_passengers
    vendor_stats = clean_trips.groupBy(*_VENDOR_KEYS).agg(
        F.count("*").alias("vendor_trips"),
        (F.count_if(is_over_capacity) / F.count("*")).alias("vendor_suspicious_share"),
    )
    return join_null_safe(
        clean_trips.filter(is_over_capacity), materialize(vendor_stats), _VENDOR_KEYS
    )


def reversals(audit: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Match negative payments to charges with the same vendor, timestamps and absolute amount.

    Matching is one-to-one, so it only needs the counts of reversals and charges.
    `matched_in_silver` counts the reversed charges that silver still treats as revenue.

    Reversals are rare. If there are at most `max_broadcast_rows`, their hashes are broadcast to
    filter out unrelated charges before the shuffle. Otherwise, all rows are grouped.
    """
    amount = F.col("total_amount")
    fingerprint = F.xxhash64(PICKUP, DROPOFF, F.abs(amount))
    reversal_hashes = audit.filter(amount < 0).select(fingerprint.alias("reversed"))
    if reversal_hashes.count() <= max_broadcast_rows:
        audit = audit.join(
            F.broadcast(reversal_hashes), fingerprint == F.col("reversed"), "semi"
        )
    return (
        audit.filter(
            F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (amount != 0)
        )
        .groupBy(*_VENDOR_KEYS, PICKUP, DROPOFF, F.abs(amount).alias("amount"))
        .agg(
            F.count_if(amount < 0).alias("reversals"),
            F.count_if(amount > 0).alias("charges"),
            F.count_if(is_clean()).alias("clean_charges"),
        )
        .filter("reversals > 0")
        .withColumn("matched", F.least("reversals", "charges"))
        .withColumn("matched_in_silver", F.least("reversals", "clean_charges"))
        .drop("clean_charges")
    )


def find_fare_outliers(
    clean_trips: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find trips priced more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per source and duration band.
    """
    group_keys = ["source", "band_minutes"]
    trips = clean_trips.withColumn("band_minutes", duration_band())
    quartiles = exact_percentiles(
        trips, group_keys, "total_amount", {"q1": 25, "q3": 75}
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    # Safe to broadcast: one row of quartiles per feed and band, 50 rows at most.
    return (
        trips.join(F.broadcast(quartiles), group_keys)
        .filter(
            ~F.col("total_amount").between(F.col("q1") - margin, F.col("q3") + margin)
        )
        .select(
            *_VENDOR_KEYS, PICKUP, DROPOFF, "total_amount", "band_minutes", "q1", "q3"
        )
    )
