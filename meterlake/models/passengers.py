"""Impute missing passenger counts for otherwise valid trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP, TRIP_COLUMNS
from meterlake.functions.clock import wall_clock
from meterlake.functions.trips import (
    MAX_PLAUSIBLE_PASSENGERS,
    cleansing_rules,
    truncated_passenger_count,
)
from meterlake.operators.joins import join_null_safe
from meterlake.session import materialize

# Pseudo-counts: each effect is shrunk toward 0 as if this many extra trips had shown no effect.
# Vendors vary widely because some operate vans, while hours vary little.
_PRIOR_VENDOR_TRIPS = 2
_PRIOR_HOUR_TRIPS = 200


def impute(audit: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate passenger counts as the global mean plus vendor and pickup-hour effects.

    The model is trained on trips with a plausible count and a pickup before `cutoff`. It is applied
    to trips with a null count (role 'imputed') and, for holdout validation, to later trips with a
    plausible count (role 'check').
    """
    rules = cleansing_rules()
    trips = audit.filter(rules["amount"] & rules["duration"]).withColumns(
        {"passenger_count": truncated_passenger_count(), "hour": F.hour(PICKUP)}
    )
    is_labeled = F.col("passenger_count").between(1, MAX_PLAUSIBLE_PASSENGERS)
    is_before_cutoff = F.col(PICKUP) < wall_clock(cutoff)
    totals = materialize(
        trips.filter(is_labeled & is_before_cutoff)
        .groupBy("vendor_id", "hour")
        .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
    )
    global_mean = F.coalesce(
        totals.agg(F.sum("passengers") / F.sum("trips")).scalar(), F.lit(1.0)
    )

    def fit_effect(expected: Column, prior_trips: int) -> Column:
        residual = F.col("passengers") - expected * F.col("trips")
        return F.sum(residual) / (F.sum("trips") + prior_trips)

    vendor_effect = fit_effect(global_mean, _PRIOR_VENDOR_TRIPS).alias("vendor_effect")
    vendors = totals.groupBy("vendor_id").agg(vendor_effect)
    hour_effect = fit_effect(
        global_mean + F.col("vendor_effect"), _PRIOR_HOUR_TRIPS
    ).alias("hour_effect")
    # At most 24 rows, so it is safe to broadcast.
    hours = (
        join_null_safe(totals, vendors, ["vendor_id"]).groupBy("hour").agg(hour_effect)
    )

    role = F.when(F.isnull("passenger_count"), "imputed").when(
        is_labeled & ~is_before_cutoff, "check"
    )
    trips_to_score = trips.withColumn("role", role).filter(F.col("role").isNotNull())
    estimate = global_mean + F.col("vendor_effect") + F.col("hour_effect")
    clamped_estimate = F.least(
        F.greatest(estimate, F.lit(1)), F.lit(MAX_PLAUSIBLE_PASSENGERS)
    )
    return (
        join_null_safe(trips_to_score, vendors, ["vendor_id"], "left")
        .join(F.broadcast(hours), "hour", "left")
        .fillna(0.0, ["vendor_effect", "hour_effect"])
        .select(
            "role",
            "source",
            *TRIP_COLUMNS,
            clamped_estimate.alias("estimated_passengers")
        )
    )
