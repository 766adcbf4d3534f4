"""Cluster vendors into peer groups by their hourly trip distribution."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ConvergenceError
from meterlake.feeds import PICKUP
from meterlake.functions.structs import array_literal
from meterlake.session import materialize

_HOURS = range(24)
# A k-means run stops once an iteration reduces its inertia (within-cluster sum of squares) by less
# than this fraction.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 1_000
_PROFILE_BATCH_SIZE = 512

_Centres = dict[int, np.ndarray]


def hourly_profiles(clean_trips: DataFrame, min_trips: int) -> DataFrame:
    """Return `peak_hour` and a `profile` of 24 hourly shares per vendor with enough `trips`."""
    hourly = clean_trips.groupBy("vendor_id", F.hour(PICKUP).alias("hour")).count()
    by_hour = [
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in _HOURS
    ]
    return (
        hourly.groupBy("vendor_id")
        .agg(F.sum("count").alias("trips"), F.array(*by_hour).alias("counts"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "vendor_id",
            "trips",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("trips")).alias(
                "profile"
            ),
        )
    )


def find_peer_groups(
    clean_trips: DataFrame,
    clusters: int = 4,
    min_trips: int = 50,
    seed: int = 0,
    starts: int = 100,
) -> DataFrame:
    """Cluster vendors by hourly profile and add each one's `distance` to its cluster centre."""
    profiles = materialize(hourly_profiles(clean_trips, min_trips))
    return cluster_profiles(profiles, clusters, seed, starts)


def cluster_profiles(
    profiles: DataFrame, clusters: int, seed: int, starts: int
) -> DataFrame:
    """Replace `profile` with its k-means `cluster` and `distance`.

    k-means is sensitive to initialization, so `starts` independent runs are fitted together, each
    on all profiles and sharing one aggregation per iteration. Only centres are collected to the
    driver. Once all runs meet the tolerance, the best continues until no assignment changes.
    """
    active_runs = dict(enumerate(_init_centres(profiles, clusters, seed, starts)))
    centres = dict(active_runs)
    inertias = dict.fromkeys(active_runs, np.inf)
    while active_runs:
        for run_id, (new_centres, inertia) in _run_kmeans_step(
            profiles, active_runs
        ).items():
            centres[run_id] = active_runs[run_id] = new_centres
            if inertia >= (1 - _CONVERGENCE_TOLERANCE) * inertias[run_id]:
                del active_runs[run_id]
            inertias[run_id] = inertia

    best = (
        centres[min(inertias, key=inertias.get)]
        if inertias
        else np.zeros((1, len(_HOURS)))
    )
    for _ in range(_MAX_ITERATIONS):
        new_centres, _ = _run_kmeans_step(profiles, {0: best}).get(0, (best, 0.0))
        if np.allclose(new_centres, best, rtol=0, atol=1e-13):
            return _assign_clusters(profiles, best).drop("profile")
        best = new_centres
    raise ConvergenceError(
        f"vendors still change clusters after {_MAX_ITERATIONS} iterations"
    )


def _init_centres(
    profiles: DataFrame, clusters: int, seed: int, starts: int
) -> np.ndarray:
    """Pick `clusters` centres per run with k-means++, or fewer if distinct profiles run out."""
    centres = np.empty((starts, 0, len(_HOURS)))
    for centre_index in range(clusters):
        row_seed = F.xxhash64("vendor_id", F.lit(centre_index), F.lit(seed)).alias(
            "luck"
        )
        candidates = profiles.select("profile", row_seed).mapInArrow(
            partial(_sample_centre_candidates, centres),
            "start LONG, speed DOUBLE, profile ARRAY<DOUBLE>",
        )
        top_profile = F.max(F.struct("speed", "profile"))["profile"]
        sampled = sorted(
            candidates.filter("speed > 0").groupBy("start").agg(top_profile).collect()
        )
        if not sampled:
            break
        centres = np.concatenate(
            [centres, [[profile] for _, profile in sampled]], axis=1
        )
    return centres if centres.size else centres[:0]


def _run_kmeans_step(
    profiles: DataFrame, centres: _Centres
) -> dict[int, tuple[np.ndarray, float]]:
    """Return each run's updated centres and its inertia under the previous centres."""
    stacked = np.array(list(centres.values()))
    partial_sums = profiles.select("profile").mapInArrow(
        partial(_compute_partial_sums, stacked),
        "centre LONG, vendors LONG, total ARRAY<DOUBLE>, scatter DOUBLE, "
        "worst DOUBLE, misfit ARRAY<DOUBLE>",
    )
    mean = F.expr(
        f"array({', '.join(f'sum(total[{hour}]) / sum(vendors)' for hour in _HOURS)})"
    )
    # Reinitialize an empty cluster at the profile farthest from its nearest centre.
    new_centre = F.when(F.sum("vendors") > 0, mean).otherwise(
        F.max_by("misfit", "worst")
    )
    rows = sorted(
        partial_sums.groupBy("centre").agg(new_centre, F.sum("scatter")).collect()
    )
    if not rows:
        return {}
    means = np.reshape([row[1] for row in rows], stacked.shape)
    inertias = np.reshape([row[2] for row in rows], stacked.shape[:2]).sum(axis=1)
    return dict(zip(centres, zip(means, inertias)))


def _iter_squared_distances(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small chunks of rows with their profiles and squared distances by run and centre."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _PROFILE_BATCH_SIZE):
            chunk = batch.slice(offset, _PROFILE_BATCH_SIZE)
            points = chunk["profile"].flatten().to_numpy().reshape(-1, len(_HOURS))
            diffs = points[:, None, None] - centres
            yield chunk, points, np.einsum("...h,...h", diffs, diffs)


def _sample_centre_candidates(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one candidate centre per chunk and run, weighted by squared distance.

    Each weight is divided by an exponential variate and the highest priority is selected. Run 0
    deterministically picks the farthest point, so an isolated outlier vendor is never missed.
    """
    run_ids = np.arange(len(centres))
    for chunk, points, sq_distances in _iter_squared_distances(centres, batches):
        rngs = map(np.random.default_rng, chunk["luck"].to_numpy().view(np.uint64))
        variates = np.array([rng.exponential(size=len(run_ids)) for rng in rngs])
        variates[:, 0] = 1.0
        priorities = (sq_distances.min(axis=2) if sq_distances.size else 1.0) / variates
        candidates = list(points[priorities.argmax(axis=0)])
        yield pa.record_batch(
            {"start": run_ids, "speed": priorities.max(axis=0), "profile": candidates}
        )


def _compute_partial_sums(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the profiles assigned to each centre of each run."""
    num_clusters = centres.shape[1]
    for _, points, sq_distances in _iter_squared_distances(centres, batches):
        membership = sq_distances.argmin(axis=2)[..., None] == np.arange(num_clusters)
        membership = membership.reshape(len(points), -1)
        min_sq_distances = np.repeat(sq_distances.min(axis=2), num_clusters, axis=1)
        yield pa.record_batch(
            {
                "centre": np.arange(membership.shape[1]),
                "vendors": membership.sum(axis=0),
                "total": list(membership.T @ points),
                "scatter": (membership * min_sq_distances).sum(axis=0),
                "worst": min_sq_distances.max(axis=0),
                "misfit": list(points[min_sq_distances.argmax(axis=0)]),
            }
        )


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the 1-based index of the nearest centre as `cluster`, and the `distance` to it."""
    sq_distances = F.transform(
        array_literal(centres.tolist(), "array<array<double>>"),
        lambda centre: F.aggregate(
            F.zip_with("profile", centre, lambda a, b: a - b),
            F.lit(0.0),
            lambda acc, d: acc + d * d,
        ),
    )
    min_sq_distance = F.array_min("squares")
    return (
        profiles.withColumn("squares", sq_distances)
        .withColumn("cluster", F.array_position("squares", min_sq_distance).cast("int"))
        .withColumn("distance", F.sqrt(min_sq_distance))
        .drop("squares")
    )
