"""Queries that read API pages and exports, and paginate a feed for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.operators import paging
from meterlake.sources import exports
from meterlake.sources.dataset import Dataset
from meterlake.sources.paged_feed import read_feed


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three yellow feed columns, following each load's offsets until a page is not full."""
    columns = ("vendorid", YELLOW.pickup, "total_amount")
    fetches = Dataset(spark, data_dir).fetches(YELLOW)
    return read_feed(fetches, YELLOW, columns, REPORTING_WINDOW).records


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files with differing headers into one table of the required fields as strings."""
    return exports.parse_csv_texts(
        Dataset(spark, data_dir).export_files().drop("file_name")
    )


def normalize_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the yellow export's timestamp and numeric columns without dropping any rows."""
    return exports.normalize(Dataset(spark, data_dir).export(YELLOW), YELLOW)


def fleet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exports on their shared columns, typed and tagged by feed but not cleansed."""
    return exports.fleet_trips(Dataset(spark, data_dir).all_exports())


def ordered_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = 1_000,
    limit: int = paging.PAGE_SIZE,
) -> DataFrame:
    """Return one page of yellow trips ordered by pickup time."""
    core = Dataset(spark, data_dir).core(YELLOW)
    return paging.ordered_page(core, YELLOW, REPORTING_WINDOW, offset, limit)


def paginate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and paginate all yellow trips in the reporting window, in a deterministic order."""
    return paging.paginate(
        Dataset(spark, data_dir).core(YELLOW), YELLOW, REPORTING_WINDOW
    )


def first_rows(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Preview the first `limit` silver trips ordered by pickup time."""
    trips = Dataset(spark, data_dir).clean_trips()
    return trips.orderBy(*paging.pickup_sort_columns(), "source").limit(limit)
