"""Detection of trips missed at extraction window boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP
from meterlake.functions.trips import is_true
from meterlake.operators.schedule import (
    join_spans,
    aggregate_by_span,
    split_windows_into_spans,
)
from meterlake.session import materialize


def find_boundary_losses(audit: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find trips that start inside a window but are not extracted by any window.

    Each trip is reported under the first window that contains its pickup. A window filters on
    pickup at its start and dropoff at its end, so it misses trips still in progress when it closes.
    Of the windows that contain a pickup, only the one that ends last needs to be checked: if it
    misses the trip, so do the others.
    """
    exclusive_end = F.col("end_date") + F.expr("INTERVAL '0.000001' SECOND")
    spans = aggregate_by_span(
        split_windows_into_spans(schedule, exclusive_end),
        F.min("window_id").alias("window_id"),
        F.max("end_date").alias("latest_end"),
    )
    return (
        join_spans(audit, materialize(spans), PICKUP)
        .filter(~is_true(F.col(DROPOFF) <= F.col("latest_end")))
        .select("window_id", *audit.columns)
    )
