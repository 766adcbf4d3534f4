"""Conform feeds to a common set of column names."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, FEEDS, PICKUP, Feed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename the publisher's columns to the names that all feeds share."""
    return df.withColumnsRenamed(
        {"vendorid": "vendor_id", feed.pickup: PICKUP, feed.dropoff: DROPOFF}
    )


def tag_source(df: DataFrame, feed: Feed) -> DataFrame:
    """Append a `source` column containing the feed name."""
    return df.withColumn("source", F.lit(feed.name))


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows whose `source` is the given feed."""
    return df.filter(F.col("source") == feed.name)


def conform_and_union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Conform, tag and union the feeds, keeping only the columns common to all of them."""
    tagged_dfs = [
        tag_source(conform_names(df, feed), feed) for feed, df in dfs_by_feed.items()
    ]
    common_columns = set.intersection(*(set(df.columns) for df in tagged_dfs))
    return union_all(df.drop(*set(df.columns) - common_columns) for df in tagged_dfs)


def aggregate_by_source(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by `source`, returning one row per feed, including empty feeds."""
    return union_all(
        tag_source(filter_by_feed(df, feed).agg(*aggregates), feed) for feed in FEEDS
    )
