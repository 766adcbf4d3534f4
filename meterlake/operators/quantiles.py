"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.running import running_sum

# Values within about 1.5% of each other are ranked by the same task.
_BLOCKS_PER_LOG_UNIT = 64


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's row count as `trips`, plus one column per named percentile.

    Uses the nearest-rank method: the p-th percentile of n values has ascending rank
    ceil(n * p / 100), so it is always an observed value. Equal values are counted before the
    shuffle, and the counts are ranked block by block. `value_column` must not contain nulls.
    """
    counts = df.groupBy(*group_keys, value_column).agg(F.count("*").alias("copies"))
    block = F.floor(F.asinh(value_column) * _BLOCKS_PER_LOG_UNIT)
    ranked = running_sum(
        counts, group_keys, order=value_column, value="copies", block=block
    )
    return select_percentiles(ranked, group_keys, value_column, percents)


def select_percentiles(
    ranked: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's lowest value whose `running` weight reaches each percent of `total`."""

    def build_percentile_expr(percent: int) -> Column:
        meets_threshold = F.col("running") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, F.col(value_column)))

    percentiles = [
        build_percentile_expr(percent).alias(name) for name, percent in percents.items()
    ]
    return ranked.groupBy(*group_keys).agg(F.max("total").alias("trips"), *percentiles)
