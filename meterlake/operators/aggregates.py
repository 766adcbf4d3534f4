"""Aggregations and statistics shared by multiple tables and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP
from meterlake.functions.clock import date_literal, date_of, month_start
from meterlake.functions.trips import is_true
from meterlake.operators.conform import union_all

_PREAGGREGATED_COUNT_COLUMN = "tallied_trips"
_PREAGGREGATED_SUM_COLUMNS = ("passenger_count", "total_amount")


def picked_up_between(start_date: date, end_date: date) -> Column:
    """Return a pushdown-friendly predicate for pickup dates in an inclusive range."""
    start_ts = date_literal(start_date).cast("timestamp_ntz")
    end_ts = F.date_add(date_literal(end_date), 1).cast("timestamp_ntz")
    return (F.col(PICKUP) >= start_ts) & (F.col(PICKUP) < end_ts)


def preaggregate_trips(clean_trips: DataFrame) -> DataFrame:
    """Compute trip counts and sums by source, vendor, pickup date and dropoff month.

    Column names are preserved, so every gold table can be built from this much smaller result.
    """
    date_columns = (date_of(PICKUP).alias(PICKUP), month_start(DROPOFF).alias(DROPOFF))
    sums = (F.sum(name).alias(name) for name in _PREAGGREGATED_SUM_COLUMNS)
    grouped = clean_trips.groupBy("source", "vendor_id", *date_columns)
    return grouped.agg(F.count("*").alias(_PREAGGREGATED_COUNT_COLUMN), *sums)


def negate_preaggregated_trips(preaggregated: DataFrame) -> DataFrame:
    """Negate the counts and sums from `preaggregate_trips` to represent removed trips."""
    return preaggregated.withColumns(
        {
            name: -F.col(name)
            for name in (_PREAGGREGATED_COUNT_COLUMN, *_PREAGGREGATED_SUM_COLUMNS)
        }
    )


def trip_count(trips: DataFrame) -> Column:
    """Return an aggregate expression that counts either individual or pre-aggregated trips."""
    return (
        F.sum(_PREAGGREGATED_COUNT_COLUMN)
        if _PREAGGREGATED_COUNT_COLUMN in trips.columns
        else F.count("*")
    )


def count_by_vendor_date(trips: DataFrame) -> DataFrame:
    """Compute `total_trips` by vendor and pickup date.

    Null vendors form a single group. Dates without trips are omitted.
    """
    grouped = trips.groupBy("vendor_id", date_of(PICKUP).alias("trip_date"))
    return grouped.agg(trip_count(trips).alias("total_trips"))


def daily_trip_series(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return zero-filled daily `total_trips` for each vendor with a trip in the date range."""
    counts = count_by_vendor_date(trips.filter(picked_up_between(start_date, end_date)))
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("trip_date", "total_trips"))
    )
    daily_count = F.try_element_at("by_date", "trip_date")
    return (
        counts.groupBy("vendor_id")
        .agg(counts_by_date.alias("by_date"))
        .withColumn(
            "trip_date",
            F.explode(F.sequence(date_literal(start_date), date_literal(end_date))),
        )
        .select(
            "vendor_id",
            "trip_date",
            F.coalesce(daily_count, F.lit(0)).alias("total_trips"),
        )
    )


def global_average(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the unweighted mean of `column` as `average`."""
    return df.agg(F.avg(column).alias("average"))


def flag_above_average(df: DataFrame, column: str) -> DataFrame:
    """Add `is_above_average`: whether `column` is strictly above its mean over all rows.

    The mean is a scalar subquery, which reuses the shuffle that produced `df`.
    """
    is_above_average = F.col(column) > global_average(df, column).scalar()
    return df.withColumn("is_above_average", is_true(is_above_average))


def summary_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min and max of `column`."""
    return df.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )


def compare_row_counts(
    dfs_by_name: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each distinct row of `columns` in each DataFrame. Nulls compare equal.

    Rows have no key, so they are compared as multisets, using one shuffle of counts and no join.
    """
    tagged_dfs = [
        df.select(*columns, F.lit(i).alias("side"))
        for i, df in enumerate(dfs_by_name.values())
    ]
    counts = [
        F.count_if(F.col("side") == i).alias(name) for i, name in enumerate(dfs_by_name)
    ]
    return union_all(tagged_dfs).groupBy(*columns).agg(*counts)
