"""Per-vendor amount statistics, with outliers removed by iterative sigma clipping."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.models.passes import fit_each_group, iterate_until_converged

_VENDOR_KEYS = ("source", "vendor_id")
_RESULT_SCHEMA = (
    "trips BIGINT, rounds INT, kept_trips BIGINT, "
    "mean DOUBLE, stddev DOUBLE, min DOUBLE, max DOUBLE, settled BOOLEAN"
)
# Histogram cells are narrower than a cent for amounts up to 200, and 415,000 cells cover all
# amounts up to 10^9.
_CELLS_PER_LOG_UNIT = 20_000


def sigma_clipped_stats(
    clean_trips: DataFrame,
    deviations: float = 3.0,
    max_clippings: int = 20,
    resolution: int = _CELLS_PER_LOG_UNIT,
) -> DataFrame:
    """Compute sigma-clipped amount statistics per source and vendor.

    Each round permanently drops amounts more than `deviations` sample standard deviations from the
    mean of the remaining amounts. `rounds` counts the rounds that dropped at least one. The result
    is exact at any `resolution`; a coarser one only takes more passes.
    """
    if deviations < 1:
        raise ValueError("clipping at less than one deviation can remove every amount")
    clip = partial(_clip_cells, deviations=deviations, max_clippings=max_clippings)
    amount = F.col("total_amount")
    initial_state = {
        "trips": F.lit(0),
        "rounds": F.lit(0),
        "min": F.lit(-math.inf),
        "max": F.lit(math.inf),
    }

    def run_pass(trips: DataFrame) -> DataFrame:
        cells = (
            trips.filter(amount.between(F.col("min"), F.col("max")))
            .groupBy(
                *_VENDOR_KEYS,
                "trips",
                "rounds",
                F.floor(F.log1p(amount) * resolution).alias("cell"),
            )
            .agg(
                F.count("*").alias("size"),
                F.avg(amount).alias("mean"),
                F.var_pop(amount).alias("variance"),
                F.min(amount).alias("low"),
                F.max(amount).alias("high"),
            )
        )
        return fit_each_group(cells, _VENDOR_KEYS, clip, _RESULT_SCHEMA)

    amounts = clean_trips.select(*_VENDOR_KEYS, amount)
    return iterate_until_converged(
        amounts, _VENDOR_KEYS, initial_state, run_pass, max_passes=max_clippings + 1
    )


def _clip_cells(
    cells: dict[str, np.ndarray], deviations: float, max_clippings: int
) -> dict:
    """Sigma-clip whole histogram cells, deferring to another pass if a bound falls inside one."""
    counts = cells["size"]
    means = cells["mean"]
    variances = cells["variance"]
    low, high = cells["low"], cells["high"]
    trip_count = cells["trips"][0] or counts.sum()
    rounds = cells["rounds"][0]
    inliers = np.argsort(low)
    while True:
        count = counts[inliers].sum()
        min_amount = low[inliers[0]]
        max_amount = high[inliers[-1]]
        mean = np.clip(
            np.average(means[inliers], weights=counts[inliers]), min_amount, max_amount
        )
        sum_squares = np.sum(
            counts[inliers] * (variances[inliers] + (means[inliers] - mean) ** 2)
        )
        stddev = math.sqrt(sum_squares / (count - 1)) if count > 1 else None
        lower, upper = (mean + sign * deviations * (stddev or 0.0) for sign in (-1, 1))
        if rounds == max_clippings or lower <= min_amount <= max_amount <= upper:
            state = {
                "trips": trip_count,
                "rounds": rounds,
                "min": min_amount,
                "max": max_amount,
            }
            return {
                **state,
                "kept_trips": count,
                "mean": mean,
                "stddev": stddev,
                "settled": True,
            }
        rounds += 1
        overlapping = inliers[(high[inliers] >= lower) & (low[inliers] <= upper)]
        inliers = inliers[(low[inliers] >= lower) & (high[inliers] <= upper)]
        if len(overlapping) > len(inliers):
            bounds = {"min": max(lower, min_amount), "max": min(upper, max_amount)}
            return {"trips": trip_count, "rounds": rounds, **bounds, "settled": False}
