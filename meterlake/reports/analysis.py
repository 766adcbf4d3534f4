"""Monthly revenue and hourly passenger reports built directly from the publisher's CSV files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP, YELLOW, Feed
from meterlake.functions.clock import month_start
from meterlake.operators.conform import filter_by_feed, tag_source, union_all
from meterlake.reports import revenue
from meterlake.reports.demand import MAY, is_in_month
from meterlake.session import materialize
from meterlake.sources.exports import normalize, read_mixed_files, parse_csv_texts


@dataclass(frozen=True)
class Analysis:
    """Monthly yellow taxi revenue statistics and fleet-wide mean passenger counts by hour."""

    revenue_stats: DataFrame
    hourly_passengers: DataFrame

    @property
    def formatted_revenue(self) -> DataFrame:
        """The revenue statistics with thousands separators and two decimal places."""
        return revenue.format_stats(self.revenue_stats)

    @property
    def described_revenue(self) -> DataFrame:
        """The revenue statistics as five unrounded rows."""
        return revenue.unpivot_stats(self.revenue_stats)

    def as_table(self) -> DataFrame:
        """Union both reports into one DataFrame with `report`, `item` and `value` columns."""
        revenue_rows = self.described_revenue.select(
            F.lit("revenue").alias("report"), F.col("summary").alias("item"), "value"
        )
        passenger_rows = self.hourly_passengers.select(
            F.lit("passengers").alias("report"),
            F.col("hour").cast("string").alias("item"),
            F.col("avg_passenger_count").alias("value"),
        )
        return revenue_rows.unionByName(passenger_rows)


def analyze(trips: DataFrame, month: int = MAY) -> Analysis:
    """Build both reports from typed trips with a `source` column, cleansed or not.

    The input is scanned once and pre-aggregated to a few hundred rows shared by both reports.
    """
    hour = F.when(is_in_month(month), F.hour(PICKUP)).alias("hour")
    totals = materialize(
        trips.groupBy("source", month_start(DROPOFF).alias(DROPOFF), hour).agg(
            F.sum("total_amount").alias("total_amount"),
            F.sum("passenger_count").alias("passengers"),
            F.count("passenger_count").alias("reported"),
        )
    )
    mean = F.try_divide(F.sum("passengers"), F.sum("reported")).alias(
        "avg_passenger_count"
    )
    hourly_means = (
        totals.filter("hour IS NOT NULL").groupBy("hour").agg(mean).orderBy("hour")
    )
    return Analysis(revenue.monthly_stats(filter_by_feed(totals, YELLOW)), hourly_means)


def analyze_files(
    spark: SparkSession, paths: Mapping[Feed, str | Sequence[str]], month: int = MAY
) -> Analysis:
    """Build both reports from each feed's CSV files, which may have different headers."""
    raw_dfs = (
        tag_source(read_mixed_files(spark, files), feed)
        for feed, files in paths.items()
    )
    return analyze(
        normalize(union_all(raw_dfs), amount_type=revenue.EXACT_AMOUNT_TYPE), month
    )


def analyze_texts(files: DataFrame, month: int = MAY) -> Analysis:
    """Build both reports from a DataFrame with one (`feed`, `csv_text`) row per CSV file."""
    raw_df = parse_csv_texts(files.select(F.col("feed").alias("source"), "csv_text"))
    return analyze(normalize(raw_df, amount_type=revenue.EXACT_AMOUNT_TYPE), month)
