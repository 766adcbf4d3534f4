"""Monthly revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF
from meterlake.functions.clock import month_label, month_start
from meterlake.operators.aggregates import summary_stats, trip_count

# Types for parsing export amounts. Decimals keep sums independent of row order.
EXACT_AMOUNT_TYPE = "decimal(22,12)"
CENTS_TYPE = "decimal(14,2)"

_STAT_COLUMNS = ("mean", "stddev", "min", "max")


def sum_by_month(trips: DataFrame) -> DataFrame:
    """Sum `total_amount` by dropoff month number across years. Null months form one group."""
    by_month = trips.groupBy(F.month(DROPOFF).alias("month"))
    return by_month.agg(F.sum("total_amount").alias("total_amount_sum"))


def monthly_stats(trips: DataFrame) -> DataFrame:
    """Return one row of summary statistics over monthly totals, not individual trips."""
    return summary_stats(sum_by_month(trips), "total_amount_sum")


def format_stats(stats: DataFrame) -> DataFrame:
    """Format statistics with thousands separators and two decimal places, rounding half to even."""
    return stats.select(
        "count", *(F.format_number(name, 2).alias(name) for name in _STAT_COLUMNS)
    )


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """Unpivot a row of statistics into five rows of `summary` and unrounded `value`."""
    numeric_stats = stats.select(
        *(F.col(name).cast("double") for name in stats.columns)
    )
    return numeric_stats.unpivot([], stats.columns, "summary", "value")


def aggregate_by_year_month(trips: DataFrame) -> DataFrame:
    """Compute trip count, exact revenue and month-over-month change per source and calendar month.

    Each amount is rounded to cents (half away from zero) before summing.
    """
    monthly_totals = trips.groupBy("source", month_start(DROPOFF).alias("month")).agg(
        F.count("*").alias("trips"),
        F.sum(F.col("total_amount").cast(CENTS_TYPE)).alias("revenue"),
    )
    window = Window.partitionBy("source").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    change = F.when(is_consecutive, F.col("revenue") - F.lag("revenue").over(window))
    return monthly_totals.select(
        "source",
        month_label("month").alias("dropoff_month"),
        "trips",
        "revenue",
        change.cast(monthly_totals.schema["revenue"].dataType).alias("revenue_change"),
    )


def rollup(clean_trips: DataFrame) -> DataFrame:
    """Roll up trips, passengers and revenue at each `level`: vendor, month, source and fleet."""
    measures = ("trips", "passengers", "revenue")
    # Pre-aggregate at the finest grain so the rollup does not process every trip four times.
    vendor_totals = clean_trips.groupBy(
        "source", month_start(DROPOFF).alias("month"), "vendor_id"
    ).agg(
        trip_count(clean_trips).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )
    level = (
        F.when(F.grouping("source") == 1, "fleet")
        .when(F.grouping("month") == 1, "source")
        .when(F.grouping("vendor_id") == 1, "month")
        .otherwise("vendor")
    )
    return (
        vendor_totals.rollup("source", "month", "vendor_id")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .withColumn("dropoff_month", month_label("month"))
        .select("level", "source", "dropoff_month", "vendor_id", *measures)
    )
