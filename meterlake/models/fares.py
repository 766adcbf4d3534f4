"""Predict trip fares from historical trips.

The model is a per-minute rate for each feed, multiplied by factors for trip duration, pickup hour
and vendor. Each term is fitted as the median residual of the preceding terms, which makes the
model robust to incorrect amounts. Levels not seen in training get a factor of 1.
"""

import logging
from datetime import datetime
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, FEEDS, PICKUP
from meterlake.functions.clock import wall_clock
from meterlake.functions.structs import array_literal
from meterlake.functions.trips import trip_minutes
from meterlake.operators.joins import join_null_safe
from meterlake.session import cached, create_local_df
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import SOURCE

log = logging.getLogger(__name__)

FARE_MODEL = Table(
    "models",
    "fare_factors",
    "Factors whose product, times a trip's minutes, is the amount expected for it.",
    (
        SOURCE,
        Field(
            "term",
            "STRING",
            "What the factor depends on: rate, duration, hour or vendor_id.",
        ),
        Field("level", "STRING", "Value of that term for which the factor holds."),
        Field(
            "factor",
            "DOUBLE",
            "Amount per minute for the rate; otherwise a multiplier.",
        ),
    ),
)

FARE_MODEL_ERRORS = Table(
    "models",
    "fare_errors",
    "Median absolute errors on the trips last scored, to within 0.01% in rank.",
    (
        Field("trips", "BIGINT", "Trips scored."),
        Field("model_error", "DOUBLE", "Error of the whole model."),
        Field("baseline_error", "DOUBLE", "Error of the feed's rate per minute alone."),
    ),
)

_VENDOR_KEYS = ("source", "vendor_id")
# Rates are quantized into 0.5% steps, with a separate lowest step for zero fares. Medians are then
# computed from a few thousand counts and do not depend on how the trips are partitioned.
_STEPS_PER_LOG_UNIT = 200
_ZERO_FARE_STEPS = float("-inf")
_DURATION_LEVELS_PER_LOG_UNIT = 8
# Pseudo-counts: each factor is shrunk toward 1 as if this many extra trips had shown no effect.
_PRIOR_TRIPS = {"rate": 0, "duration": 0, "hour": 10, "vendor_id": 10}


def train(lake: Lake, clean_trips: DataFrame) -> None:
    """Fit the model in one pass over `clean_trips` and overwrite the stored model."""
    levels = _term_levels()
    steps = _to_log_steps(F.col("total_amount") / trip_minutes()).alias("steps")
    counts = (
        clean_trips.withColumns(levels)
        .groupBy("source", "vendor_id", *levels, steps)
        .count()
    )
    with cached(counts) as residuals:
        fitted_rows = []
        for term in levels:
            effects = _median_residual_steps(residuals, term).collect()
            effect = _lookup_fitted_value(effects, term, "steps", default=0)
            # Levels with mostly zero fares get a factor of 0, leaving no residual for later terms.
            residuals = residuals.filter(effect > _ZERO_FARE_STEPS).withColumn(
                "steps", F.col("steps") - effect
            )
            fitted_rows += effects
        vendors = _median_residual_steps(residuals, "vendor_id")
        model = vendors.unionByName(
            create_local_df(lake.spark, fitted_rows, vendors.schema.toDDL())
        )
        factor = F.exp(F.col("steps") / _STEPS_PER_LOG_UNIT)
        lake.replace(FARE_MODEL, model.withColumn("factor", factor).drop("steps"))


def score(lake: Lake, clean_trips: DataFrame) -> DataFrame:
    """Add the stored model's `predicted_amount` and a rate-only `baseline_amount`.

    Both are 0 if the training set was empty. A feed with no training trips falls back to the mean
    rate of the other feeds.
    """
    model = lake.read(FARE_MODEL)
    levels = _term_levels()
    fitted_rows = model.filter(F.col("term").isin(list(levels))).collect()
    fallback_rate = fmean(
        [row.factor for row in fitted_rows if row.term == "rate"] or [0.0]
    )
    rate = _lookup_fitted_value(fitted_rows, "rate", "factor", default=fallback_rate)
    duration, hour = (
        _lookup_fitted_value(fitted_rows, term, "factor", default=1)
        for term in ("duration", "hour")
    )
    vendor = F.coalesce("factor", F.lit(1.0))
    vendors = model.filter("term = 'vendor_id'").withColumnRenamed("level", "vendor_id")
    return join_null_safe(
        clean_trips.withColumns(levels), vendors, _VENDOR_KEYS, "left"
    ).select(
        *clean_trips.columns,
        (rate * duration * hour * vendor * trip_minutes()).alias("predicted_amount"),
        (rate * trip_minutes()).alias("baseline_amount"),
    )


def compute_error_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the model and the baseline."""

    def median_abs_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("total_amount")), 0.5
        )

    return scored.agg(
        F.count("*").alias("trips"),
        median_abs_error("predicted_amount").alias("model_error"),
        median_abs_error("baseline_amount").alias("baseline_error"),
    )


def train_and_score(lake: Lake, clean_trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on pickups before `cutoff`, score the rest, and store the model and error metrics."""
    is_before_cutoff = F.col(PICKUP) < wall_clock(cutoff)
    train(lake, clean_trips.filter(is_before_cutoff))
    scored = score(lake, clean_trips.filter(~is_before_cutoff))
    lake.replace(FARE_MODEL_ERRORS, compute_error_metrics(scored))
    log.info("fare model: %s", lake.read(FARE_MODEL_ERRORS).first())
    return scored.select(
        "source", "vendor_id", PICKUP, DROPOFF, "total_amount", "predicted_amount"
    )


def _to_log_steps(factor: Column) -> Column:
    return F.when(factor > 0, F.rint(F.ln(factor) * _STEPS_PER_LOG_UNIT)).otherwise(
        _ZERO_FARE_STEPS
    )


def _term_levels() -> dict[str, Column]:
    """Return zero-based levels for the low-cardinality terms. Only the vendor term is unbounded."""
    duration = F.floor(F.log1p(trip_minutes() * 60) * _DURATION_LEVELS_PER_LOG_UNIT)
    return {"rate": F.lit(0), "duration": duration.cast("int"), "hour": F.hour(PICKUP)}


def _median_residual_steps(residuals: DataFrame, term: str) -> DataFrame:
    """Compute the median residual `steps`, with shrinkage, per source and `level` of `term`."""
    trip_count = F.sum("count")
    median = F.percentile("steps", 0.5, F.col("count"))
    weight = trip_count / (trip_count + _PRIOR_TRIPS[term])
    shrunk_median = F.when(
        median > _ZERO_FARE_STEPS, F.rint(median * weight)
    ).otherwise(_to_log_steps(1 - weight))
    return (
        residuals.groupBy("source", term, "steps")
        .agg(trip_count.alias("count"))
        .groupBy(
            "source",
            F.lit(term).alias("term"),
            F.col(term).cast("string").alias("level"),
        )
        .agg(shrunk_median.alias("steps"))
    )


def _lookup_fitted_value(
    fitted_rows: list[Row], term: str, value: str, default: float
) -> Column:
    """Look up the fitted `value` for each row's source and `term` level, without a join."""
    feed_cases = []
    for feed in FEEDS:
        by_level = {
            int(r.level): r[value]
            for r in fitted_rows
            if (r.source, r.term) == (feed.name, term)
        }
        values = [by_level.get(level) for level in range(max(by_level, default=0) + 1)]
        fitted_value = F.get(array_literal(values, "array<double>"), term)
        feed_cases.append(F.when(F.col("source") == feed.name, fitted_value))
    return F.coalesce(*feed_cases, F.lit(default))
