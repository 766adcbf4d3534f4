"""Tests for sketches and models against exact or brute-force results and on holdout trips."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import product
from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.feeds import TRIP_COLUMNS, YELLOW
from meterlake.models import (
    anomalies,
    clipping,
    fares,
    forecast,
    passengers,
    peers,
    tariffs,
)
from meterlake.models.segments import TYPICAL_TRIPS
from meterlake.operators.cleansing import cleanse
from meterlake.queries import audits, models, reports
from meterlake.queries.models import TRAINING_CUTOFF
from meterlake.session import materialize
from meterlake.sources.dataset import Dataset
from tests.compare import row_multiset
from tests.made_up import create_audit_df, trip


def minutes(row) -> float:
    return (row.dropoff_datetime - row.pickup_datetime) / timedelta(minutes=1)


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_vendor(rows) -> dict:
    return group_rows(rows, lambda row: (row.source, row.vendor_id))


def group_by_month_and_overall(rows) -> dict:
    def get_pickup_month(row) -> str:
        return row.pickup_datetime.isoformat()[:7] if row.pickup_datetime else "unknown"

    monthly_groups = group_rows(rows, lambda row: (row.source, get_pickup_month(row)))
    return monthly_groups | group_rows(rows, lambda row: (row.source, "all"))


def replace_holdout_values(df, column: str, value):
    """Return `df` with `column` set to `value` for holdout trips, which models must not train on."""
    is_holdout = F.col("pickup_datetime") >= TRAINING_CUTOFF.isoformat()
    return df.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = group_by_month_and_overall(
        Dataset(spark, data_dir).clean_trips().collect()
    )
    estimates = reports.approx_trip_percentiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 2 * len(groups)
    for row in estimates:
        get_measure = (
            minutes
            if row.measure == "minutes"
            else lambda trip_row: trip_row.total_amount
        )
        values = sorted(map(get_measure, groups[row[:2]]))
        assert row.trips == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * row.trips), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.trips), row.trips)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    groups = group_by_month_and_overall(
        Dataset(spark, data_dir).audit_trips().collect()
    )
    estimates = audits.approx_column_cardinality(spark, data_dir).collect()
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == len(TRIP_COLUMNS) * len(groups)
    )
    for row in estimates:
        values = [
            r[row.column_name]
            for r in groups[row[:2]]
            if r[row.column_name] is not None
        ]
        assert row.filled_values == len(values)
        tolerance = max(0.05 * len(set(values)), 2) if values else 0
        assert abs(row.distinct_estimate - len(set(values))) <= tolerance


def clip_by_brute_force(amounts: list[float]) -> tuple:
    values, iterations = np.array(amounts), 0
    while iterations < 20 and len(values) > 1:
        inliers = values[np.abs(values - values.mean()) <= 3 * values.std(ddof=1)]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    stddev = values.std(ddof=1) if len(values) > 1 else None
    return (
        len(amounts),
        iterations,
        len(values),
        values.mean(),
        stddev,
        values.min(),
        values.max(),
    )


def assert_clipping_matches_brute_force(trips_df, result_df):
    groups = group_by_vendor(trips_df.collect())
    rows = result_df.collect()
    assert len(rows) == len(groups)
    for row in rows:
        expected = clip_by_brute_force(
            [trip_row.total_amount for trip_row in groups[row[:2]]]
        )
        np.testing.assert_allclose(
            np.array(row[2:], float), np.array(expected, float), rtol=1e-9
        )


def test_sigma_clipped_stats_match_brute_force(spark, data_dir):
    trips_df = Dataset(spark, data_dir).clean_trips()
    assert_clipping_matches_brute_force(
        trips_df, models.clipped_fare_stats(spark, data_dir)
    )


@pytest.mark.parametrize("resolution", [1, 20_000])
def test_sigma_clipping_is_exact_with_coarse_bins_and_stops_at_max_iterations(
    spark, resolution
):
    slow_converging_amounts = [1.0] * 300 + [1.05**power for power in range(420)]
    amounts = {"endless": slow_converging_amounts, "single": [7.0], "equal": [0.1] * 30}
    rows = [
        trip(amount=amount, vendor=vendor)
        for vendor in amounts
        for amount in amounts[vendor]
    ]
    trips_df = cleanse(create_audit_df(spark, rows))
    result_df = clipping.sigma_clipped_stats(trips_df, resolution=resolution)
    assert_clipping_matches_brute_force(trips_df, result_df)
    assert result_df.agg(F.max("rounds")).first()[0] == 20


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2
    ).mean()


def minimize_by_golden_section(objective, low: float, high: float) -> float:
    ratio = (math.sqrt(5) - 1) / 2
    best_point = high - ratio * (high - low)
    best_value = objective(best_point)
    for _ in range(70):
        probe = low + ratio * (high - low)
        if (value := objective(probe)) < best_value:
            low = best_point
            best_point = probe
            best_value = value
        else:
            low, high = probe, low
    return best_value


def assert_minimizes_huber_loss(trips_df, result_df):
    groups = group_by_vendor(row for row in trips_df.collect() if minutes(row) <= 180)
    fits = result_df.collect()
    assert {row[:3] for row in fits} == {
        (*k, len(v)) for k, v in groups.items() if len(v) >= 30
    }
    for fit in fits:
        x, y = np.array([(minutes(row), row.total_amount) for row in groups[fit[:2]]]).T
        loss = huber_loss(y - fit.base_amount - fit.per_minute * x)
        assert fit.mean_loss == pytest.approx(loss, rel=1e-6, abs=1e-15)

        def minimize_over_intercept(slope: float) -> float:
            residuals = y - slope * x
            return minimize_by_golden_section(
                lambda b: huber_loss(residuals - b), residuals.min(), residuals.max()
            )

        assert (
            loss
            <= 1.001 * minimize_by_golden_section(minimize_over_intercept, -1e4, 1e4)
            + 1e-15
        )


def test_robust_rates_minimize_huber_loss(spark, data_dir):
    trips_df = Dataset(spark, data_dir).clean_trips()
    assert_minimizes_huber_loss(trips_df, models.robust_fare_rates(spark, data_dir))


def test_robust_rates_minimize_huber_loss_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    wide_durations = rng.uniform(1, 60, 200)
    narrow_durations = rng.uniform(10, 10.1, 200)
    vendor_samples = {
        "exact": (wide_durations, 3 + 1.5 * wide_durations),
        "one duration": (np.full(200, 10.0), rng.uniform(5, 50, 200)),
        "narrow": (
            narrow_durations,
            300 * (narrow_durations - 9.9) + rng.normal(0, 1, 200),
        ),
        "wild": (
            wide_durations,
            np.where(rng.random(200) < 0.4, 9e8, 3 + wide_durations),
        ),
        "scattered": (wide_durations, rng.uniform(0, 1e5, 200)),
        "free": (wide_durations, np.zeros(200)),
    }
    rows = [
        trip(minutes=x, amount=y, vendor=v)
        for v, xy in vendor_samples.items()
        for x, y in zip(*xy)
    ]
    trips_df = cleanse(create_audit_df(spark, rows))
    assert_minimizes_huber_loss(trips_df, tariffs.fit_robust_rates(trips_df))


def test_trip_segments_match_reference_kmeans(spark, data_dir):
    trips = Dataset(spark, data_dir).clean_trips().collect()
    points = np.log1p([(minutes(row), row.total_amount) for row in trips]).reshape(
        -1, 2
    )
    centroids = np.log1p(TYPICAL_TRIPS)
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    expected = [(n + 1, (labels == n).sum(), *np.expm1(centroids[n])) for n in range(4)]
    np.testing.assert_allclose(
        models.trip_segments(spark, data_dir).collect(), expected, rtol=1e-9
    )


@pytest.mark.parametrize("size", ["small", "sample"])
def test_fare_model_outperforms_flat_rate_baseline(spark, lake, datasets, size):
    trips_df = Dataset(spark, datasets[size]).clean_trips()
    training_rows = (
        row for row in trips_df.collect() if row.pickup_datetime < TRAINING_CUTOFF
    )
    rates = {
        source: median(row.total_amount / minutes(row) for row in rows)
        for source, rows in group_rows(training_rows, lambda row: row.source).items()
    }
    scored_rows = fares.train_and_score(lake, trips_df, TRAINING_CUTOFF).collect()
    model_error = median(
        abs(row.predicted_amount - row.total_amount) for row in scored_rows
    )
    baseline_error = median(
        abs(rates[row.source] * minutes(row) - row.total_amount) for row in scored_rows
    )
    assert model_error < 0.8 * baseline_error
    metrics = lake.read(fares.FARE_MODEL_ERRORS).first()
    assert metrics == pytest.approx(
        (len(scored_rows), model_error, baseline_error), rel=0.03
    )


def test_fare_predictions_are_valid_without_target_leakage(spark, lake, data_dir):
    trips_df = Dataset(spark, data_dir).clean_trips()
    predictions = row_multiset(models.fare_model(spark, data_dir).drop("total_amount"))
    assert predictions.total() == sum(
        r.pickup_datetime >= TRAINING_CUTOFF for r in trips_df.collect()
    )
    assert all(0 <= row[-1] < math.inf for row in predictions)
    perturbed_df = fares.train_and_score(
        lake, replace_holdout_values(trips_df, "total_amount", 1e6), TRAINING_CUTOFF
    )
    assert row_multiset(perturbed_df.drop("total_amount")) == predictions


def test_fare_model_learns_vendor_rates_despite_outliers(spark, lake):
    markup_by_vendor = {"cheap": 1.0, "usual": 1.2, None: 1.5}
    rows = [
        trip(day, duration, (4 + duration) * markup, vendor=vendor)
        for day in ("2023-04-01 12:00", "2023-05-01 12:00")
        for vendor, markup in markup_by_vendor.items()
        for duration in np.linspace(3, 40, 300)
    ]
    outliers = [
        trip("2023-04-02 12:00", n, 9e8 * (n % 2), vendor="usual") for n in range(3, 40)
    ]
    scored_df = fares.train_and_score(
        lake, cleanse(create_audit_df(spark, rows + outliers)), TRAINING_CUTOFF
    )
    assert all(
        abs(row.predicted_amount / row.total_amount - 1) < 0.1
        for row in scored_df.collect()
    )


def test_fare_model_fits_long_trips_extreme_rates_and_zero_fares(spark, lake):
    fares_by_duration = {
        0.01: 5e4,
        1: 0.0,
        10: 20.0,
        30: 60.0,
        400: 800.0,
        5_000: 30_000.0,
    }
    rows = [
        trip(day, duration, amount)
        for day in ("2023-04-01", "2023-04-02", "2023-05-01")
        for duration, amount in fares_by_duration.items()
    ]
    scored_df = fares.train_and_score(
        lake, cleanse(create_audit_df(spark, rows)), TRAINING_CUTOFF
    )
    for row in scored_df.collect():
        assert row.predicted_amount == pytest.approx(row.total_amount, rel=0.01)


def test_fare_model_predicts_zero_without_training_data(spark, lake):
    scored_df = fares.train_and_score(
        lake, cleanse(create_audit_df(spark, [trip()])), TRAINING_CUTOFF
    )
    assert [row.predicted_amount for row in scored_df.collect()] == [0.0]


@pytest.mark.parametrize("size", ["small", "sample", "odd"])
def test_passenger_imputation_is_comparable_to_vendor_mean_baseline(
    spark, datasets, size
):
    trips = Dataset(spark, datasets[size]).clean_trips().collect()
    training_rows = [row for row in trips if row.pickup_datetime < TRAINING_CUTOFF]
    labeled_rows = [row for row in training_rows if 1 <= row.passenger_count <= 8]
    vendor_means = defaultdict(
        lambda: mean(row.passenger_count for row in labeled_rows)
    )
    for vendor, rows in group_rows(labeled_rows, lambda row: row.vendor_id).items():
        if vendor is not None:
            vendor_means[vendor] = mean(row.passenger_count for row in rows)
    holdout_rows = (
        models.impute_passenger_counts(spark, datasets[size])
        .filter("role = 'check'")
        .collect()
    )
    mse = mean(
        (row.estimated_passengers - row.passenger_count) ** 2 for row in holdout_rows
    )
    assert mse <= 1.1 * mean(
        (vendor_means[row.vendor_id] - row.passenger_count) ** 2 for row in holdout_rows
    )


def test_passenger_imputation_covers_expected_rows_without_target_leakage(
    spark, data_dir
):
    audit_df = Dataset(spark, data_dir).audit_trips()
    valid_df = audit_df.filter(
        "total_amount >= 0 AND pickup_datetime < dropoff_datetime"
    )
    has_valid_label = F.expr("passenger_count >= 1 AND passenger_count < 9")
    estimates_df = models.impute_passenger_counts(spark, data_dir)
    expected_by_role = {
        "imputed": valid_df.filter("passenger_count IS NULL"),
        "check": valid_df.filter(has_valid_label).filter(
            "pickup_datetime >= '2023-05-01'"
        ),
    }
    for role, expected_df in expected_by_role.items():
        actual_df = estimates_df.filter(F.col("role") == role).select(*audit_df.columns)
        assert row_multiset(actual_df) == row_multiset(
            expected_df.withColumn("passenger_count", F.floor("passenger_count"))
        )
    assert all(1 <= row.estimated_passengers <= 8 for row in estimates_df.collect())
    perturbed_label = F.when(has_valid_label, 8).otherwise(F.col("passenger_count"))
    perturbed_df = passengers.impute(
        replace_holdout_values(audit_df, "passenger_count", perturbed_label),
        TRAINING_CUTOFF,
    )
    before, after = (
        sorted(row[-1] for row in df.collect()) for df in (estimates_df, perturbed_df)
    )
    np.testing.assert_allclose(after, before, rtol=1e-12)


@pytest.mark.parametrize("size", ["small", "sample", "empty"])
def test_forecast_is_no_worse_than_weekday_mean_baseline_without_leakage(
    spark, datasets, size
):
    trips_df = Dataset(spark, datasets[size]).clean_trips(YELLOW)
    daily_trips = group_rows(
        trips_df.collect(), lambda row: (row.vendor_id, row.pickup_datetime.date())
    )
    training_dates = [date(2023, 1, 1) + timedelta(n) for n in range(120)]
    vendors = {
        vendor
        for vendor, day in daily_trips
        if training_dates[0] <= day <= training_dates[-1]
    }
    rows = models.daily_trips_forecast(spark, datasets[size]).collect()
    forecast_dates = [date(2023, 5, n) for n in range(1, 32)]
    assert {row[:2] for row in rows} == set(product(vendors, forecast_dates))

    model_error = baseline_error = 0
    for vendor, day, actual, predicted in rows:
        assert actual == len(daily_trips[vendor, day]) and predicted >= 0
        baseline = mean(
            len(daily_trips[vendor, d])
            for d in training_dates
            if d.weekday() == day.weekday()
        )
        model_error = model_error + abs(predicted - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert model_error <= baseline_error

    training_df = trips_df.filter("pickup_datetime < '2023-05-01'")
    forecast_df = forecast.forecast_daily_trips(
        training_df, training_dates[0], date(2023, 5, 1), date(2023, 5, 31)
    )
    assert set(forecast_df.drop("actual_trips").collect()) == {
        (*row[:2], row[3]) for row in rows
    }


def test_forecast_ignores_spikes_and_days_before_first_vendor_trip(spark):
    april_dates = [f"2023-04-{day:02d}" for day in range(1, 31)]
    rows = [trip(day, vendor=None) for day in april_dates * 2] + [
        trip(april_dates[9], vendor=None)
    ] * 99
    rows += [
        trip(april_dates[-1], vendor="newest"),
        trip("2023-05-02", vendor="too new"),
    ]
    date_bounds = (date(2023, 1, 1), date(2023, 5, 1), date(2023, 5, 7))
    result_df = forecast.forecast_daily_trips(
        cleanse(create_audit_df(spark, rows)), *date_bounds
    )
    assert row_multiset(result_df.select("vendor_id", "forecast_trips")) == {
        (None, 2): 7,
        ("newest", 1): 7,
    }


def assert_clusters_converged(trips_df, assignments) -> np.ndarray:
    """Assert that each vendor is assigned to its nearest centroid and return the hourly profiles."""
    vendor_trips = group_rows(trips_df.collect(), lambda row: row.vendor_id)
    assert {row[:2] for row in assignments} == {
        (k, len(v)) for k, v in vendor_trips.items() if len(v) >= 50
    }
    pickup_hours = [
        [trip_row.pickup_datetime.hour for trip_row in vendor_trips[row.vendor_id]]
        for row in assignments
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in pickup_hours]
    )
    labels = np.array([row.cluster for row in assignments])
    assert set(labels) == set(range(1, 1 + min(4, len(np.unique(profiles, axis=0)))))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    for row, profile in zip(assignments, profiles):
        distances = {
            label: np.linalg.norm(profile - centroids[label]) for label in centroids
        }
        assert row.peak_hour == profile.argmax()
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-9
    return profiles


def test_vendor_clusters_converge(spark, data_dir):
    trips_df = Dataset(spark, data_dir).clean_trips()
    assert_clusters_converged(
        trips_df, models.vendor_profile_clusters(spark, data_dir).collect()
    )
    assert_clusters_converged(
        trips_df, peers.find_peer_groups(trips_df, starts=1).collect()
    )


@pytest.mark.parametrize("vendors", [2, 8])
def test_vendor_clusters_minimize_inertia(spark, vendors):
    pickup_hours = np.random.default_rng(1).integers(0, 5, (vendors, 50))
    rows = [
        trip(f"2023-05-01 0{h}:00", vendor=str(v))
        for v, hours in enumerate(pickup_hours)
        for h in hours
    ]
    trips_df = cleanse(create_audit_df(spark, rows))
    assignments = peers.find_peer_groups(trips_df).collect()
    profiles = assert_clusters_converged(trips_df, assignments)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            profiles[labels == c].var(0).sum() * (labels == c).sum()
            for c in set(labels)
        )

    labelings = (np.array([0, *rest]) for rest in product(range(4), repeat=vendors - 1))
    assert sum(row.distance**2 for row in assignments) == pytest.approx(
        min(map(compute_inertia, labelings))
    )


def test_single_outlier_vendor_forms_own_cluster_at_scale(spark):
    rng = np.random.default_rng(3)
    true_labels = np.append(np.arange(20_000) % 3, 3)
    points = np.eye(24)[true_labels] + rng.normal(0, 0.001, (len(true_labels), 24))
    table = pa.table(
        {"vendor_id": list(map(str, range(len(true_labels)))), "profile": list(points)}
    )
    profiles_df = materialize(spark.createDataFrame(table))
    result_df = peers.cluster_profiles(profiles_df, clusters=4, seed=0, starts=100)
    expected_inertia = sum(
        points[true_labels == label].var(0).sum() * sum(true_labels == label)
        for label in range(4)
    )
    assert sum(row.distance**2 for row in result_df.collect()) == pytest.approx(
        expected_inertia
    )


def test_more_extreme_values_rank_as_more_anomalous(spark):
    trips_by_column = {
        "total_amount": [trip(amount=amount) for amount in (1e9, 5e4, 20)],
        "passenger_count": [
            trip(passengers=count) for count in (-1e9, 1e6, 600, -1, 1)
        ],
    }
    for column, ordered_trips in trips_by_column.items():
        scored_df = anomalies.score_anomalies(
            cleanse(create_audit_df(spark, ordered_trips + [trip()] * 50))
        )
        ranks = dict(scored_df.select(column, "anomaly_rank").collect())
        ordered_values = [
            row[3 if column == "total_amount" else 4] for row in ordered_trips
        ]
        assert [ranks[value] for value in ordered_values] == list(
            range(1, len(ordered_trips) + 1)
        )


def test_injected_anomalies_rank_first_with_correct_feature_attribution(spark):
    rng = np.random.default_rng(2)
    normal_trips = [
        trip(
            f"2023-05-01 {hour}:00",
            duration,
            3 + 1.2 * duration,
            rng.choice([1, 1, 2]),
            "usual",
        )
        for hour, duration in zip(
            rng.integers(10, 14, 20_000), rng.uniform(7, 50, 20_000)
        )
    ]
    anomalous_trips = [
        trip(minutes=8, amount=60, vendor="amount"),
        trip(minutes=1400, vendor="duration"),
        trip("2023-05-01 03:00", amount=15, vendor="hour"),
        trip(passengers=48, amount=15, vendor="passengers"),
    ]
    scored_df = anomalies.score_anomalies(
        cleanse(create_audit_df(spark, normal_trips + anomalous_trips))
    )
    top_anomalies = scored_df.orderBy("anomaly_rank").take(len(anomalous_trips))
    assert all(row.vendor_id == row.oddest_feature for row in top_anomalies)


def test_all_trips_are_ranked_by_anomaly_score(spark, data_dir):
    trips_df = Dataset(spark, data_dir).clean_trips()
    scored_df = models.trip_anomaly_scores(spark, data_dir)
    assert row_multiset(scored_df.select(*trips_df.columns)) == row_multiset(trips_df)
    ranked_rows = scored_df.select("anomaly_score", "anomaly_rank").collect()
    scores = np.sort([score for score, _ in ranked_rows])
    for score, rank in set(ranked_rows):
        assert score >= 0 and rank == 1 + len(scores) - np.searchsorted(
            scores, score, "right"
        )
