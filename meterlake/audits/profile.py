"""Profiling of the audit columns: exact statistics, cardinality sketches and frequent amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP, TRIP_COLUMNS
from meterlake.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    month_label,
    month_start,
    integer_divide,
)
from meterlake.functions.structs import named_struct
from meterlake.operators.conform import aggregate_by_source, union_all
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import SOURCE

COLUMN_SKETCHES = Table(
    "control",
    "column_sketches",
    "Small summaries of the audit columns, which combine over any set of months.",
    (
        SOURCE,
        Field("pickup_month", "STRING", "Month of the pickups as yyyy-MM, or unknown."),
        Field("column_name", "STRING", "Column that is summarized."),
        Field("filled_values", "BIGINT", "Exact number of its non-null values."),
        Field("sketch", "BINARY", "HyperLogLog sketch of its distinct values."),
    ),
)

_NUMERIC_COLUMNS = ("total_amount", "passenger_count")
_TIMESTAMP_COLUMNS = (PICKUP, DROPOFF)
# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14


def profile_columns(audit: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and summary statistics per source and column."""

    def build_column_stats(name: str) -> Column:
        numeric_col = F.col(name).cast("double") if name in _NUMERIC_COLUMNS else None
        null_double = F.lit(None).cast("double")
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        agg_funcs = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
        return named_struct(
            {
                "column_name": name,
                "filled_values": F.count(name),
                "null_values": F.count("*") - F.count(name),
                **{
                    key: null_double if numeric_col is None else func(numeric_col)
                    for key, func in agg_funcs.items()
                },
                "earliest": (
                    F.min(name) if name in _TIMESTAMP_COLUMNS else null_timestamp
                ),
                "latest": F.max(name) if name in _TIMESTAMP_COLUMNS else null_timestamp,
            }
        )

    join_keys = ["source", "column_name"]
    stats_array = F.array(*map(build_column_stats, TRIP_COLUMNS)).alias("columns")
    column_stats = aggregate_by_source(audit, stats_array).select(
        "source", F.inline("columns")
    )
    distinct_counts = union_all(
        _count_distinct_values(audit, name) for name in TRIP_COLUMNS
    )
    count_cols = ["filled_values", "null_values", "distinct_values"]
    return (
        column_stats.join(distinct_counts, join_keys, "left")
        .fillna(0, "distinct_values")
        .select(
            *join_keys,
            *count_cols,
            "mean",
            "stddev",
            "min",
            "max",
            "earliest",
            "latest"
        )
    )


def _count_distinct_values(audit: DataFrame, name: str) -> DataFrame:
    """Compute a column's exact distinct count per source without reading other columns."""
    df, count_expr = audit, F.count_distinct(name)
    if name in _TIMESTAMP_COLUMNS:
        # Pack timestamps that differ only in their second into one bitmap, which shuffles
        # one row per minute instead of sixty.
        second = F.pmod(
            integer_divide(F.col("micros"), MICROS_PER_SECOND), F.lit(60)
        ).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), second)
        df = (
            audit.select("source", epoch_micros(name).alias("micros"))
            .groupBy("source", F.col("micros") - second * MICROS_PER_SECOND)
            .agg(F.bit_or(bit).alias("seen"))
        )
        count_expr = F.sum(F.bit_count("seen"))
    name_col = F.lit(name).alias("column_name")
    return df.groupBy("source", name_col).agg(count_expr.alias("distinct_values"))


def store_sketches(lake: Lake, audit: DataFrame) -> None:
    """Overwrite the stored sketches with one per source, pickup month and column of `audit`."""

    def build_column_sketch(name: str) -> Column:
        # Hash first so the sketch accepts every data type and also counts empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(hashed, _SKETCH_BITS)
        return named_struct(
            {"column_name": name, "filled_values": F.count(name), "sketch": sketch}
        )

    month = F.coalesce(month_label("month"), F.lit("unknown"))
    sketches = (
        audit.groupBy("source", month_start(PICKUP).alias("month"))
        .agg(F.array(*map(build_column_sketch, TRIP_COLUMNS)).alias("columns"))
        .select("source", month.alias("pickup_month"), F.inline("columns"))
    )
    lake.replace(COLUMN_SKETCHES, sketches)


def estimate_cardinality(lake: Lake) -> DataFrame:
    """Estimate distinct counts per source, column and month (or 'all') from the stored sketches."""
    return (
        lake.read(COLUMN_SKETCHES)
        .withColumn("pickup_month", F.explode(F.array("pickup_month", F.lit("all"))))
        .groupBy("source", "pickup_month", "column_name")
        .agg(
            F.sum("filled_values").alias("filled_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_amounts(audit: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find amounts that make up at least 1 / `inverse_support` of a source's non-null amounts.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = (
        audit.filter(F.col("total_amount").isNotNull())
        .groupBy("source", "total_amount")
        .agg(F.count("*").alias("estimated_trips"))
    )
    # Safe to broadcast: one row per feed.
    source_totals = counts.groupBy("source").agg(
        F.sum("estimated_trips").alias("source_amounts")
    )
    is_frequent = F.col("estimated_trips") * inverse_support >= F.col("source_amounts")
    return counts.join(F.broadcast(source_totals), "source").filter(is_frequent)
