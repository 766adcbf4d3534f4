"""Segment trips by duration and amount using k-means."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.trips import trip_minutes
from meterlake.session import cached, create_local_df

# Initial segment centres, as (minutes, amount).
TYPICAL_TRIPS = ((5, 10), (12, 18), (25, 35), (45, 70))


def cluster_trips(
    clean_trips: DataFrame,
    initial_centres: Sequence[tuple[float, float]] = TYPICAL_TRIPS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means on (ln(1 + minutes), ln(1 + amount)) and return each segment's size and centre.

    Duplicate points are collapsed into weighted points, leaving far fewer rows than trips. Each
    iteration is one aggregation over them, with one result row per segment. Ties go to the
    lower-numbered segment, and an empty segment keeps its previous centre.
    """
    points = (
        clean_trips.groupBy(trip_minutes().alias("minutes"), "total_amount")
        .count()
        .select(
            F.log1p("minutes").alias("x"), F.log1p("total_amount").alias("y"), "count"
        )
    )
    centres = [
        (math.log1p(minutes), math.log1p(amount)) for minutes, amount in initial_centres
    ]
    sizes = [0] * len(centres)
    means = [
        F.sum(F.col(axis) * F.col("count")) / F.sum("count") for axis in ("x", "y")
    ]
    with cached(points):
        for _ in range(iterations):
            sizes = [0] * len(centres)
            segment_stats = points.groupBy(_nearest_centre(centres)).agg(
                F.sum("count"), *means
            )
            for index, size, x, y in segment_stats.collect():
                sizes[index], centres[index] = size, (x, y)
    return create_local_df(
        clean_trips.sparkSession,
        [
            (i + 1, sizes[i], math.expm1(x), math.expm1(y))
            for i, (x, y) in enumerate(centres)
        ],
        "segment INT, trips BIGINT, center_minutes DOUBLE, center_amount DOUBLE",
    )


def _nearest_centre(centres: Sequence[tuple[float, float]]) -> Column:
    offsets = [(F.col("x") - x, F.col("y") - y) for x, y in centres]
    sq_distances = [dx * dx + dy * dy for dx, dy in offsets]
    min_sq_distance = F.least(*sq_distances, F.lit(math.inf))
    return F.coalesce(
        *(F.when(dist == min_sq_distance, i) for i, dist in enumerate(sq_distances))
    )
