"""Trip cleansing rules and derived metrics, defined on the conformed column names."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP
from meterlake.functions.clock import minutes_between

# Higher passenger counts are implausible but not impossible, so those trips are kept.
MAX_PLAUSIBLE_PASSENGERS = 8

BAND_MINUTES = 5
LAST_BAND = 120


def cleansing_rules() -> dict[str, Column]:
    """Return the silver validation rules in the order applied. A null result fails the rule."""
    return {
        "amount": F.col("total_amount") >= 0,
        "passengers": F.col("passenger_count").isNotNull(),
        "duration": F.col(PICKUP) < F.col(DROPOFF),
    }


def is_clean() -> Column:
    """Check whether a trip passes every rule. Left nullable to allow predicate pushdown."""
    return reduce(and_, cleansing_rules().values())


def is_true(condition: Column) -> Column:
    """Coalesce a null `condition` to false so it is safe to negate or store."""
    return F.coalesce(condition, F.lit(False))


def is_rejected() -> Column:
    """Check whether a trip fails any rule. The null-safe complement of `is_clean`."""
    return ~is_true(is_clean())


def rejection_reasons() -> Column:
    """Return a trip's comma-separated rejection reasons, or an empty string for a clean trip."""
    pickup = F.col(PICKUP)
    dropoff = F.col(DROPOFF)
    amount = F.col("total_amount")
    reasons = {
        "null_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "null_passengers": F.col("passenger_count").isNull(),
        "null_time": pickup.isNull() | dropoff.isNull(),
        "zero_duration": pickup == dropoff,
        "reversed_times": pickup > dropoff,
    }
    return F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in reasons.items())
    )


def truncated_passenger_count() -> Column:
    """Return the reported passenger count, truncated toward zero."""
    return F.col("passenger_count").cast("int")


def trip_minutes() -> Column:
    """Return the trip duration in minutes, including the fractional part."""
    return minutes_between(PICKUP, DROPOFF)


def duration_band() -> Column:
    """Return the lower bound of a clean trip's five-minute band. The last band is open-ended."""
    band = F.floor(trip_minutes() / BAND_MINUTES) * BAND_MINUTES
    return F.least(band, F.lit(LAST_BAND)).cast("int")
