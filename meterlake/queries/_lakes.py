"""Scratch lakes initialized from a dataset's core tables."""

from pyspark.sql import SparkSession

from meterlake.feeds import FEEDS, Feed
from meterlake.plans.layers import build_silver
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake
from meterlake.tables import core_table


def build_silver_lake(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS, **options
) -> Lake:
    """Register the dataset's core files as tables, without copying them, and build silver."""
    lake = Lake.scratch(spark, **options)
    dataset = Dataset(spark, data_dir)
    for feed in feeds:
        lake.declare(core_table(feed), dataset.core_path(feed))
    build_silver(lake, feeds)
    return lake
