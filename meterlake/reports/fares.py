"""Distributions of trip amounts and durations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.functions.clock import month_label, month_start, integer_divide
from meterlake.functions.structs import array_literal
from meterlake.functions.trips import duration_band, trip_minutes
from meterlake.operators.quantiles import exact_percentiles, select_percentiles

_EXACT_PERCENTS = (25, 50, 75, 95, 99)
_ESTIMATED_PERCENTS = (50, 90, 99)


def vendor_percentiles(clean_trips: DataFrame) -> DataFrame:
    """Compute exact amount percentiles per source and vendor, which are robust to outliers."""
    percentiles = {f"p{percent}": percent for percent in _EXACT_PERCENTS}
    return exact_percentiles(
        clean_trips, ["source", "vendor_id"], "total_amount", percentiles
    )


def duration_histogram(clean_trips: DataFrame) -> DataFrame:
    """Compute trip count, mean amount and cumulative share per source and five-minute bucket."""
    histogram = clean_trips.groupBy(
        "source", duration_band().alias("band_minutes")
    ).agg(F.count("*").alias("trips"), F.avg("total_amount").alias("avg_amount"))
    window = Window.partitionBy("source")
    share = F.sum("trips").over(window.orderBy("band_minutes")) / F.sum("trips").over(
        window
    )
    return histogram.withColumn("cumulative_share", share)


def approx_percentiles(clean_trips: DataFrame, points: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of amount and duration per source, by month and for 'all' months.

    Each month is sketched as `points` evenly spaced quantiles. The 'all' rows merge these sketches,
    weighted by monthly trip count. Each estimate is an observed value from its group, with a rank
    error of at most 2 / `points` of the group size.
    """
    quantiles = array_literal(
        [n / points for n in range(1, points + 1)], "array<double>"
    )
    measures = {"amount": F.col("total_amount"), "minutes": trip_minutes()}
    sketches = clean_trips.groupBy("source", month_start(PICKUP).alias("month")).agg(
        F.count("*").alias("weight"),
        *(
            F.percentile_approx(c, quantiles, points).alias(name)
            for name, c in measures.items()
        ),
    )
    group_keys = ("source", "pickup_month", "measure")
    window = Window.partitionBy(*group_keys)
    ranked = (
        sketches.unpivot(
            ["source", "month", "weight"], list(measures), "measure", "value"
        )
        .withColumn(
            "pickup_month", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .withColumn("value", F.explode("value"))
        .withColumn("running", F.sum("weight").over(window.orderBy("value")))
        .withColumn("total", F.sum("weight").over(window))
    )
    percentiles = {f"p{percent}": percent for percent in _ESTIMATED_PERCENTS}
    estimates = select_percentiles(ranked, group_keys, "value", percentiles)
    return estimates.withColumn("trips", integer_divide(F.col("trips"), points))
