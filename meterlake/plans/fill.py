"""Backfill core from the publisher's exports with trips lost to failed or unstable pagination."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import (
    DROPOFF,
    FEEDS,
    PICKUP,
    REPORTING_WINDOW,
    TRIP_COLUMNS,
    Feed,
    TripWindow,
)
from meterlake.functions.parsing import empty_to_null
from meterlake.operators.aggregates import compare_row_counts
from meterlake.operators.conform import filter_by_feed, conform_and_union_feeds
from meterlake.plans.journal import Journal
from meterlake.plans.staging import append_once
from meterlake.sources.exports import normalize
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import AUDIT_FIELDS, core_table

log = logging.getLogger(__name__)

FILLED_TRIPS = Table(
    "control",
    "filled_trips",
    "Trips that were added to core from the exports, because the API's pages lacked them.",
    (
        *AUDIT_FIELDS,
        Field("fill_no", "INT", "Repair that added the trip, counted from 0."),
    ),
    partition_by=("fill_no",),
    external=True,
)

_AUDIT_COLUMNS = ("source", *TRIP_COLUMNS)
_MAX_COPIES_PER_CHUNK = 1 << 16


def fill_core(
    lake: Lake, exports: Mapping[Feed, DataFrame], window: TripWindow = REPORTING_WINDOW
) -> int:
    """Append exported trips missing from each feed's core table and return the number added.

    The trips are written to FILLED_TRIPS first and appended from there, so the next call can
    resume an interrupted backfill.
    """
    journal = Journal(lake, "fill core")
    completed_steps = journal.steps()
    fill_no = len(completed_steps) // 2
    if f"recorded {fill_no}" not in completed_steps:
        typed_exports = {
            feed: normalize(export, feed, amount_type="float", whole_counts=False)
            for feed, export in exports.items()
        }
        passenger_count = F.col("passenger_count").cast("float")
        exported = conform_and_union_feeds(typed_exports).withColumn(
            "passenger_count", passenger_count
        )
        core = conform_and_union_feeds(
            {feed: lake.read(core_table(feed)) for feed in exports}
        )
        missing_trips = find_missing_trips(
            core.filter(window.holds()), exported.filter(window.holds())
        )
        lake.replace_partition(FILLED_TRIPS, missing_trips, fill_no=fill_no)
        journal.record(f"recorded {fill_no}")

    filled_trips = lake.read(FILLED_TRIPS).filter(F.col("fill_no") == fill_no)
    for feed in FEEDS:
        table = core_table(feed)
        feed_trips = (
            filter_by_feed(filled_trips, feed)
            .select(*TRIP_COLUMNS)
            .toDF(*table.columns)
        )
        if not feed_trips.isEmpty():
            append_once(lake, table, feed_trips, f"fill {fill_no}")
    journal.record(f"appended {fill_no}")
    added_count = filled_trips.count()
    log.info("%d trips were added to core from the exports", added_count)
    return added_count


def find_missing_trips(core: DataFrame, exported: DataFrame) -> DataFrame:
    """Return exported trips missing from core, per source, vendor, pickup and dropoff time.

    A trip with a corrected amount or passenger count is not missing, so each group yields only as
    many rows as the export has in excess of core. They are taken from exported trips with no exact
    match in core, ordered by amount and passenger count descending.
    """
    datasets = {
        "stored": core.withColumn("vendor_id", empty_to_null(F.col("vendor_id"))),
        "exported": exported,
    }
    sort_order = (
        F.desc_nulls_last("total_amount"),
        F.desc_nulls_last("passenger_count"),
    )
    group_window = Window.partitionBy("source", "vendor_id", PICKUP, DROPOFF).orderBy(
        *sort_order
    )
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_diff = F.col("exported") - F.col("stored")
    unmatched = F.greatest(count_diff, F.lit(0))
    remaining = (
        F.sum(count_diff).over(full_frame)
        - F.sum(unmatched).over(running_frame)
        + unmatched
    )
    # Explode in two stages to cap the array size when a row has many copies.
    chunks = F.sequence("copies", F.lit(1), F.lit(-_MAX_COPIES_PER_CHUNK))
    copy_indices = F.sequence(F.lit(1), F.least("left", F.lit(_MAX_COPIES_PER_CHUNK)))
    return (
        compare_row_counts(datasets, _AUDIT_COLUMNS)
        .withColumn("copies", F.least(unmatched, remaining))
        .filter("copies > 0")
        .withColumn("left", F.explode(chunks))
        .withColumn("copy", F.explode(copy_indices))
        .select(*_AUDIT_COLUMNS)
    )


def read_core_with_origin(lake: Lake) -> DataFrame:
    """Read all feeds' core tables, adding an `origin` column of "api" or "export"."""
    core = conform_and_union_feeds(
        {feed: lake.read(core_table(feed)) for feed in FEEDS}
    ).select(*_AUDIT_COLUMNS)
    filled_trips = lake.read(FILLED_TRIPS).select(*_AUDIT_COLUMNS)
    api_trips = core.exceptAll(filled_trips).withColumn("origin", F.lit("api"))
    return api_trips.unionByName(
        core.intersectAll(filled_trips).withColumn("origin", F.lit("export"))
    )
