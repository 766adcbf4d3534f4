"""Split a table into consecutive ranges for sequential processing."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_by_range(df: DataFrame, column: str, num_slices: int) -> list[DataFrame]:
    """Split `df` into up to `num_slices` slices of similar size, in ascending order of `column`.

    `column` must not contain nulls. Rows with the same value stay together. Each slice is a range
    filter, so its scan skips the files and row groups of the other slices.
    """
    if num_slices < 2:
        return [df]
    quantiles = F.percentile_approx(
        column, [i / num_slices for i in range(1, num_slices)], 100 * num_slices
    )
    # Collect split points as strings, which is lossless for numbers and timezone-naive timestamps.
    split_points = (
        df.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    bounds = [F.lit(point).cast(df.schema[column].dataType) for point in split_points]

    def filter_range(lower: Column | None, upper: Column | None) -> DataFrame:
        filtered = df if lower is None else df.filter(F.col(column) > lower)
        return filtered if upper is None else filtered.filter(F.col(column) <= upper)

    return [
        filter_range(lower, upper) for lower, upper in pairwise([None, *bounds, None])
    ]


def scan_split_settings(spark: SparkSession, num_slices: int) -> dict[str, str]:
    """Return Spark settings that create enough scan partitions for each slice to use every core."""
    return {
        "spark.sql.files.minPartitionNum": str(
            num_slices * spark.sparkContext.defaultParallelism
        )
    }
