"""Statistical model queries. Predictive models are trained on data before May 2023."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.models import (
    anomalies,
    clipping,
    fares,
    forecast,
    passengers,
    peers,
    segments,
    tariffs,
)
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake

TRAINING_CUTOFF = datetime(2023, 5, 1)


def clipped_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per vendor, excluding outliers by sigma clipping."""
    return clipping.sigma_clipped_stats(Dataset(spark, data_dir).clean_trips())


def robust_fare_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare and per-minute rate with an outlier-robust fit."""
    return tariffs.fit_robust_rates(Dataset(spark, data_dir).clean_trips())


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into four segments by duration and amount."""
    return segments.cluster_trips(Dataset(spark, data_dir).clean_trips())


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on trips before the cutoff and predict amounts for later trips."""
    trips = Dataset(spark, data_dir).clean_trips()
    return fares.train_and_score(Lake.scratch(spark), trips, TRAINING_CUTOFF)


def impute_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts and predict known post-cutoff counts for validation."""
    return passengers.impute(Dataset(spark, data_dir).audit_trips(), TRAINING_CUTOFF)


def daily_trips_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily yellow trip counts per vendor for May."""
    dates = (
        REPORTING_WINDOW.start.date(),
        TRAINING_CUTOFF.date(),
        REPORTING_WINDOW.end.date(),
    )
    return forecast.forecast_daily_trips(
        Dataset(spark, data_dir).clean_trips(YELLOW), *dates
    )


def vendor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four peer groups by hourly activity profile."""
    return peers.find_peer_groups(Dataset(spark, data_dir).clean_trips())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean trips by anomaly score over amount, duration, hour and passenger count."""
    return anomalies.score_anomalies(Dataset(spark, data_dir).clean_trips())
