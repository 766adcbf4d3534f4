"""Reports on revenue, demand, fares and vendors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.operators.aggregates import count_by_vendor_date, flag_above_average
from meterlake.reports import (
    analysis,
    concurrency,
    demand,
    fares,
    occupancy,
    revenue,
    vendors,
)
from meterlake.sources.dataset import Dataset
from meterlake.sources.exports import fleet_trips, prefilter_by_month

_FIRST_DATE = REPORTING_WINDOW.start.date()
_LAST_DATE = REPORTING_WINDOW.end.date()


def _yellow_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = Dataset(spark, data_dir).exported_trips(
        YELLOW, amount_type=revenue.EXACT_AMOUNT_TYPE
    )
    return revenue.monthly_stats(trips)


def monthly_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted summary statistics of the yellow export's monthly revenue."""
    return revenue.format_stats(_yellow_revenue_stats(spark, data_dir))


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the yellow export's monthly revenue as five rows of unrounded statistics."""
    stats = revenue.unpivot_stats(_yellow_revenue_stats(spark, data_dir))
    return stats.select(
        "summary", F.col("value").cast("string").alias("total_amount_sum"), "value"
    )


def hourly_passengers(
    spark: SparkSession, data_dir: str, month: int = demand.MAY
) -> DataFrame:
    """Compute the mean passenger count by hour of day for `month` across both feeds' exports."""
    exports = Dataset(spark, data_dir).all_exports()
    filtered = {
        feed: prefilter_by_month(export, feed, month)
        for feed, export in exports.items()
    }
    return demand.hourly_passengers(fleet_trips(filtered), month)


def export_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue and passenger reports from raw CSV files as a single table."""
    return analysis.analyze_texts(Dataset(spark, data_dir).export_files()).as_table()


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each export's monthly revenue to the cent, with the month-over-month change."""
    return revenue.aggregate_by_year_month(
        Dataset(spark, data_dir).exported_trips(amount_type=revenue.CENTS_TYPE)
    )


def vendor_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of yellow trips per vendor for dashboards."""
    trips = Dataset(spark, data_dir).clean_trips(YELLOW)
    return vendors.daily_trend(trips, _FIRST_DATE, _LAST_DATE)


def vendor_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a vendor's yellow trips doubled or halved versus its weekday baseline."""
    trips = Dataset(spark, data_dir).clean_trips(YELLOW)
    return vendors.volume_alerts(trips, _FIRST_DATE, _LAST_DATE)


def above_average_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's streaks of consecutive above-average days."""
    counts = count_by_vendor_date(Dataset(spark, data_dir).clean_trips(YELLOW))
    return vendors.above_average_streaks(flag_above_average(counts, "total_trips"))


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors within each feed and month, with their shares of trips and revenue."""
    return vendors.market_share(Dataset(spark, data_dir).clean_trips())


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count distribution per vendor, including null and invalid values."""
    return demand.passenger_mix(Dataset(spark, data_dir).audit_trips())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passenger counts and amounts by feed, weekday and hour."""
    return demand.weekly_demand_grid(
        Dataset(spark, data_dir).clean_trips(), _FIRST_DATE, _LAST_DATE
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, i.e. the minimum fleet size needed to serve them."""
    trips = Dataset(spark, data_dir).clean_trips()
    return concurrency.daily_peaks(trips.filter(REPORTING_WINDOW.holds()))


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each trip's duration and revenue across the clock hours it spans."""
    trips = Dataset(spark, data_dir).clean_trips()
    return occupancy.hourly_occupancy(trips.filter(REPORTING_WINDOW.holds()))


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per vendor."""
    return fares.vendor_percentiles(Dataset(spark, data_dir).clean_trips())


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trip duration histogram with the mean amount per bucket."""
    return fares.duration_histogram(Dataset(spark, data_dir).clean_trips())


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amount and duration per feed and month."""
    return fares.approx_percentiles(Dataset(spark, data_dir).clean_trips())
