"""Propagate deliveries and backfills through core, silver and gold, keeping the layers consistent.

A change is first *prepared*: all of its output is staged in the lake without modifying any target
table. It is then *applied* from staging in idempotent steps. Every job that writes silver first
applies any prepared changes left by a crash. Because core stores every change, a full rebuild
from core produces the same silver and gold as the incremental updates.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import FEEDS, PICKUP, TRIP_COLUMNS, Feed
from meterlake.functions.clock import date_of
from meterlake.operators.cleansing import cleanse
from meterlake.operators.conform import union_all, conform_and_union_feeds
from meterlake.plans import gold
from meterlake.plans.journal import Journal
from meterlake.plans.staging import (
    append_once,
    apply_staged_partitions,
    apply_with_retained_rows,
    staged,
)
from meterlake.reports.revenue import rollup
from meterlake.session import materialize
from meterlake.sources.lake import Lake, Table
from meterlake.tables import (
    ARRIVED_TRIPS,
    GOLD_CHANGES,
    GOLD_REVENUE_ROLLUP,
    GOLD_VENDOR_DAILY,
    GOLD_VENDOR_MONTHLY,
    RELOADED_TRIPS,
    core_table,
    silver_table,
)

DAY_KEY = ["source", "day"]

_JOB_NAME = "change layers"
_PREPARED, _APPLIED = "prepared ", "applied "


def with_day_key(trips: DataFrame) -> DataFrame:
    """Rename `feed` to `source` and add the pickup date as `day`."""
    return trips.withColumnRenamed("feed", "source").withColumn("day", date_of(PICKUP))


def get_latest_reload_times(reloads: DataFrame) -> DataFrame:
    """Return the latest reload timestamp for each source and day."""
    grouped = with_day_key(reloads).filter("day IS NOT NULL").groupBy(*DAY_KEY)
    return materialize(grouped.agg(F.max("reloaded_at").alias("reloaded_at")))


def select_reload_rows(reloads: DataFrame, days: DataFrame) -> DataFrame:
    """Return the reload rows that match `days` on source, day and reload timestamp."""
    return with_day_key(reloads).join(days, [*DAY_KEY, "reloaded_at"], "semi")


def read_current_core(
    lake: Lake,
    feeds: Iterable[Feed] = FEEDS,
    get_core_table: Callable[[Feed], Table] = core_table,
) -> DataFrame:
    """Read current audit rows: each day's latest reload or original extract, plus all arrivals."""
    extracts_by_feed = {feed: lake.read(get_core_table(feed)) for feed in feeds}
    feed_filter = F.col("source").isin([feed.name for feed in extracts_by_feed])
    dfs = [conform_and_union_feeds(extracts_by_feed)]
    if lake.is_stored(RELOADED_TRIPS):
        reloads = lake.read(RELOADED_TRIPS).filter(feed_filter)
        days = get_latest_reload_times(reloads)
        dfs = [
            with_day_key(dfs[0]).join(days, DAY_KEY, "anti"),
            select_reload_rows(reloads, days),
        ]
    if lake.is_stored(ARRIVED_TRIPS):
        dfs.append(lake.read(ARRIVED_TRIPS).filter(feed_filter))
    return union_all(df.select("source", *TRIP_COLUMNS) for df in dfs)


def apply_pending_changes(lake: Lake) -> set[str]:
    """Apply any prepared but unapplied changes, and return the IDs of all changes so far."""
    journal = Journal(lake, _JOB_NAME)
    steps = journal.steps()
    change_ids = {
        step.removeprefix(_PREPARED) for step in steps if step.startswith(_PREPARED)
    }
    for change_id in change_ids:
        if _APPLIED + change_id not in steps:
            _apply_change(
                lake,
                change_id,
                is_delivery=steps[_PREPARED + change_id] == ARRIVED_TRIPS.name,
            )
            journal.record(_APPLIED + change_id)
    return change_ids


def has_gold(lake: Lake) -> bool:
    """Return whether all incrementally updated gold tables have been built."""
    return lake.is_stored(GOLD_VENDOR_DAILY) and lake.is_stored(GOLD_REVENUE_ROLLUP)


def commit_change(
    lake: Lake, change_id: str, core: Table, delta: DataFrame, silver_before: DataFrame
) -> None:
    """Commit a change whose rows for `core` are already staged.

    `delta` is the change to silver: either new clean trips, or pre-aggregated trips with removals
    negated. Gold is updated from `delta` alone. `silver_before`, which may be pre-aggregated, is
    read only to initialize a gold table that has not been built yet.
    """

    def read_or_build(
        table: Table, build: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return lake.read(table) if lake.is_stored(table) else build(silver_before)

    daily = read_or_build(
        GOLD_VENDOR_DAILY, lambda df: gold.flag_daily_counts(gold.daily_counts(df))
    )
    daily = gold.apply_daily_delta(daily, delta).withColumn(
        "change_id", F.lit(change_id)
    )
    lake.replace(staged(GOLD_CHANGES), daily)
    subtotals = gold.apply_rollup_delta(
        read_or_build(GOLD_REVENUE_ROLLUP, rollup), delta
    )
    lake.replace(staged(GOLD_REVENUE_ROLLUP), subtotals)
    Journal(lake, _JOB_NAME).record(_PREPARED + change_id, core.name)
    apply_pending_changes(lake)


def _apply_change(lake: Lake, change_id: str, is_delivery: bool) -> None:
    silver = silver_table(lake)
    core = ARRIVED_TRIPS if is_delivery else RELOADED_TRIPS
    trips = lake.read(staged(core))
    append_once(lake, core, trips, change_id)
    if is_delivery:
        append_once(lake, silver, cleanse(trips).select(*silver.columns), change_id)
    elif lake.daily_silver:
        apply_staged_partitions(lake, silver)
    else:
        apply_with_retained_rows(lake, silver, change_id)
    daily = lake.read(staged(GOLD_CHANGES))
    lake.replace(GOLD_VENDOR_DAILY, daily.select(*GOLD_VENDOR_DAILY.columns))
    lake.replace(GOLD_VENDOR_MONTHLY, gold.flag_monthly_counts(daily))
    lake.replace(GOLD_REVENUE_ROLLUP, lake.read(staged(GOLD_REVENUE_ROLLUP)))
    changed_rows = daily.filter("change != 'unchanged'").drop("change_id")
    lake.replace_partition(GOLD_CHANGES, changed_rows, change_id=change_id)
