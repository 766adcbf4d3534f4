"""Reproducible random sampling of rows without a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import join_null_safe
from meterlake.operators.running import running_sum
from meterlake.session import materialize

# Leading hash bits that identify a row's bucket. As many bits after them identify its block.
_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement; add `stratum_rows` and `weight`.

    Rows in a stratum are logically ordered by the hash of their values, with a separate position
    for each duplicate. The sample is a random set of positions, so it depends on `seed` but not on
    input order. No full sort is needed: counts per hash bucket identify the buckets that contain
    the sampled positions, and only rows in those buckets are shuffled.
    """
    hashed = df.withColumn("hash", F.xxhash64(*df.columns))
    hashed = hashed.withColumn("bucket", F.shiftright("hash", 64 - _BUCKET_BITS))
    bucket_keys = [*strata, "bucket"]
    sampled_positions = materialize(
        _draw_bucket_positions(
            hashed.groupBy(*bucket_keys).count(), strata, sample_size, seed
        )
    )

    candidates = (
        join_null_safe(
            hashed, sampled_positions.select(*bucket_keys), bucket_keys, "semi"
        )
        .groupBy("hash", "bucket", *df.columns)
        .count()
        .withColumn("line", F.struct("hash", *df.columns))
    )
    block = F.shiftright("hash", 64 - 2 * _BUCKET_BITS)
    ranked = running_sum(
        candidates, bucket_keys, order="line", value="count", block=block
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return (
        join_null_safe(ranked, sampled_positions, bucket_keys)
        .filter("place >= running - count AND place < running")
        .select(*df.columns, "stratum_rows", weight.alias("weight"))
    )


def _draw_bucket_positions(
    bucket_counts: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return one row per sampled position, with its bucket and its offset within it as `place`."""
    stratum_sizes = bucket_counts.groupBy(*strata).agg(
        F.sum("count").alias("stratum_rows")
    )
    positions = _sample_distinct_positions(
        F.col("stratum_rows"), sample_size, F.xxhash64(F.lit(seed), *strata)
    )
    sampled_positions = stratum_sizes.withColumn("place", F.explode(positions))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("bucket")
    ) - F.col("count")
    return (
        join_null_safe(
            bucket_counts.withColumn("preceding", preceding_count),
            sampled_positions,
            strata,
        )
        .withColumn("place", F.col("place") - F.col("preceding"))
        .filter("place >= 0 AND place < count")
        .select(*strata, "bucket", "place", "stratum_rows")
    )


def _sample_distinct_positions(
    row_count: Column, sample_size: int, seed: Column
) -> Column:
    """Draw min(sample_size, row_count) distinct integers in [0, row_count) by Floyd's algorithm."""

    def draw_position(selected: Column, upper_bound: Column) -> Column:
        candidate = F.pmod(F.xxhash64(seed, upper_bound), upper_bound + 1)
        position = F.when(F.array_contains(selected, candidate), upper_bound).otherwise(
            candidate
        )
        return F.array_append(selected, position)

    upper_bounds = F.sequence(
        F.greatest(row_count - sample_size, F.lit(0)), row_count - 1
    )
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), draw_position)
