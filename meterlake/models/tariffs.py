"""Estimate each vendor's base charge and per-minute rate with Huber regression."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.trips import trip_minutes
from meterlake.models.passes import fit_each_group, iterate_until_converged

_VENDOR_KEYS = ("source", "vendor_id")
_RESULT_SCHEMA = "trips BIGINT, base_amount DOUBLE, per_minute DOUBLE, mean_loss DOUBLE, settled BOOLEAN"

# Histogram cells are log-spaced, so resolution is highest where residuals are small. 100,000 cells
# cover durations up to three hours and absolute residuals from 10^-9 to 10^9.
_MINUTE_CELLS_PER_LOG_UNIT = 8
_RESIDUAL_CELLS_PER_LOG_UNIT = 24
_SMALLEST_RESIDUAL = 1e-9

_MAX_PASSES = 30
_MAX_REWEIGHTINGS = 2_000


def fit_robust_rates(
    clean_trips: DataFrame,
    threshold: float = 2.0,
    max_minutes: float = 180.0,
    min_trips: int = 30,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Regress amount on minutes per source and vendor, minimizing the mean Huber loss.

    The loss is quadratic for residuals up to `threshold` and linear beyond it, so the fit is robust
    to incorrect amounts. Each pass computes the exact loss of the current fit, then refits on
    binned trips. A vendor converges once the estimated relative loss reduction is below
    `tolerance`, usually in the second pass.
    """
    minutes = F.col("minutes")
    residual = (
        F.col("total_amount") - F.col("base_amount") - F.col("per_minute") * minutes
    )
    abs_error = F.abs(residual)
    loss = F.when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    update_fit = partial(
        _update_linear_fit,
        threshold=threshold,
        min_trips=min_trips,
        tolerance=tolerance,
    )

    def run_pass(trips: DataFrame) -> DataFrame:
        minutes_bin = F.floor(F.log1p(minutes) * _MINUTE_CELLS_PER_LOG_UNIT)
        error_bin = F.floor(
            F.log1p(abs_error / _SMALLEST_RESIDUAL) * _RESIDUAL_CELLS_PER_LOG_UNIT
        )
        bin_keys = (
            minutes_bin.alias("column"),
            (error_bin * F.signum(residual)).cast("int").alias("row"),
        )
        cells = trips.groupBy(
            *_VENDOR_KEYS, "base_amount", "per_minute", *bin_keys
        ).agg(
            F.count("*").alias("size"),
            F.avg(minutes).alias("minutes"),
            F.stddev_pop(minutes).alias("minutes_spread"),
            F.avg(residual).alias("residual"),
            F.sum(loss).alias("loss"),
        )
        return fit_each_group(cells, _VENDOR_KEYS, update_fit, _RESULT_SCHEMA)

    trips = clean_trips.select(
        *_VENDOR_KEYS, "total_amount", trip_minutes().alias("minutes")
    )
    initial_state = {"base_amount": F.lit(0.0), "per_minute": F.lit(0.0)}
    fits = iterate_until_converged(
        trips.filter(minutes <= max_minutes),
        _VENDOR_KEYS,
        initial_state,
        run_pass,
        _MAX_PASSES,
    )
    return fits.filter(F.col("trips") >= min_trips)


def _update_linear_fit(
    cells: dict[str, np.ndarray], threshold: float, min_trips: int, tolerance: float
) -> dict:
    """Refit on the cells, keeping the current coefficients unless the loss improves enough."""
    trip_count = cells["size"].sum()
    if trip_count < min_trips:
        return {"trips": trip_count, "settled": True}
    # Use two points per cell to preserve its duration variance, and thus the curvature of the loss.
    mean = cells["minutes"]
    stddev = cells["minutes_spread"]
    minutes = np.concatenate([mean - stddev, mean + stddev])
    weights = np.tile(cells["size"], 2) / (2 * trip_count)
    intercept_delta, slope_delta, loss_reduction = _fit_huber(
        minutes, np.tile(cells["residual"], 2), weights, threshold
    )

    mean_loss = cells["loss"].sum() / trip_count
    converged = bool(loss_reduction <= tolerance * mean_loss + _SMALLEST_RESIDUAL**2)
    return {
        "trips": trip_count,
        "base_amount": cells["base_amount"][0]
        + (0.0 if converged else intercept_delta),
        "per_minute": cells["per_minute"][0] + (0.0 if converged else slope_delta),
        "mean_loss": mean_loss,
        "settled": converged,
    }


def _fit_huber(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS).

    Returns the intercept, the slope and the loss reduction compared with predicting zero.
    """

    def mean_loss(abs_errors: np.ndarray) -> float:
        capped = np.minimum(abs_errors, threshold)
        return np.sum(weights * capped * (abs_errors - capped / 2))

    abs_errors = np.abs(y)
    initial_loss = loss = mean_loss(abs_errors)
    for _ in range(_MAX_REWEIGHTINGS):
        irls_weights = weights / np.maximum(abs_errors, threshold)
        irls_weights /= irls_weights.sum()
        mean_x = np.sum(irls_weights * x)
        mean_y = np.sum(irls_weights * y)
        var_x = np.sum(irls_weights * (x - mean_x) ** 2)
        is_constant_x = var_x <= (1e-12 * mean_x) ** 2
        slope = (
            0.0
            if is_constant_x
            else np.sum(irls_weights * (x - mean_x) * (y - mean_y)) / var_x
        )
        intercept = mean_y - slope * mean_x
        abs_errors = np.abs(y - intercept - slope * x)
        previous_loss, loss = loss, mean_loss(abs_errors)
        if previous_loss - loss <= 1e-10 * previous_loss:
            break
    return intercept, slope, initial_loss - loss
