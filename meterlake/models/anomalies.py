"""Score and rank trips by anomaly so that analysts can review the most unusual ones first."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP
from meterlake.functions.structs import named_struct
from meterlake.functions.trips import trip_minutes
from meterlake.operators.running import running_sum
from meterlake.session import materialize

# Maps each feature to those it is conditioned on: an amount is only anomalous given its duration.
_CONDITIONING_FEATURES = {
    "duration": (),
    "amount": ("duration",),
    "hour": (),
    "passengers": (),
}
# Bin resolution of the numeric features, which are binned on a log scale.
_BINS_PER_DOUBLING = {"duration": 1.5, "amount": 1.75, "passengers": 3.0}


def score_anomalies(clean_trips: DataFrame) -> DataFrame:
    """Add `anomaly_score`, `anomaly_rank` and `oddest_feature` (the top contributor) to each trip.

    Each feature's bin is compared with the feed's modal bin. It scores one point per halving of
    the bin's trip count and, for numeric features, one per doubling or halving of the value, with
    no upper limit. A fully typical trip scores 0. Rank 1 is the most anomalous, and ties share
    a rank.

    Scores and ranks are computed on a materialized histogram. As long as it is small, Spark
    broadcasts it and the trips are not shuffled.
    """
    bins = _feature_bins()
    binned = clean_trips.withColumns(bins)
    bin_keys = ["source", *bins]
    scored = histogram = materialize(binned.groupBy(*bin_keys).count())
    for feature, conditioning_cols in _CONDITIONING_FEATURES.items():
        scored = scored.join(
            _points(histogram, feature), ["source", *conditioning_cols, feature]
        )

    points = {feature: F.col(f"{feature}_points") for feature in _CONDITIONING_FEATURES}
    top_feature = F.greatest(
        *(named_struct({"points": points[f], "feature": f}) for f in points)
    )
    score = F.round(sum(points.values()), 6)
    score_cols = {"anomaly_score": score, "oddest_feature": top_feature["feature"]}
    scored = materialize(
        scored.withColumns(score_cols).select(*bin_keys, "count", *score_cols)
    )
    ranked = scored.join(_rank_scores(scored), "anomaly_score")
    bin_scores = materialize(
        ranked.select(*bin_keys, "anomaly_score", "anomaly_rank", "oddest_feature")
    )
    return binned.join(bin_scores, bin_keys).drop(*bins)


def _feature_bins() -> dict[str, Column]:
    def to_log_bin(feature: str, value: Column) -> Column:
        index = F.floor(
            F.log2(F.abs(value.cast("double")) + 1.0) * _BINS_PER_DOUBLING[feature]
        )
        return F.when(value < 0, -index).otherwise(index)

    bins = {
        "duration": to_log_bin("duration", trip_minutes()),
        "amount": to_log_bin("amount", F.col("total_amount")),
        "hour": F.hour(PICKUP),
        "passengers": to_log_bin("passengers", F.col("passenger_count")),
    }
    return {feature: column.cast("smallint") for feature, column in bins.items()}


def _points(histogram: DataFrame, feature: str) -> DataFrame:
    """Score each bin of a feature. A window partition holds only one conditioning group's bins."""
    group_keys = ("source", *_CONDITIONING_FEATURES[feature])
    modal_bin = F.max(F.struct("in_bin", feature)).over(Window.partitionBy(*group_keys))
    points = F.log2(modal_bin["in_bin"] / F.col("in_bin"))
    if feature in _BINS_PER_DOUBLING:
        points += (
            F.abs(F.col(feature) - modal_bin[feature]) / _BINS_PER_DOUBLING[feature]
        )
    counts = histogram.groupBy(*group_keys, feature).agg(F.sum("count").alias("in_bin"))
    return counts.select(*group_keys, feature, points.alias(f"{feature}_points"))


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank each distinct score as one plus the number of trips with a higher score."""
    counts = scored.groupBy("anomaly_score").agg(F.sum("count").alias("tied"))
    counts = counts.withColumn("order", -F.col("anomaly_score"))
    cumulative = running_sum(
        counts, [], order="order", value="tied", block=F.floor("order")
    )
    return cumulative.select(
        "anomaly_score", F.expr("running - tied + 1").alias("anomaly_rank")
    )
