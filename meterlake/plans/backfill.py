"""Backfill whole pickup days from re-extracted data."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP, TRIP_COLUMNS
from meterlake.functions.clock import date_literal
from meterlake.operators.aggregates import (
    compare_row_counts,
    negate_preaggregated_trips,
    picked_up_between,
    preaggregate_trips,
)
from meterlake.operators.cleansing import cleanse
from meterlake.operators.conform import union_all
from meterlake.plans.changes import (
    DAY_KEY,
    with_day_key,
    commit_change,
    apply_pending_changes,
    has_gold,
    get_latest_reload_times,
    select_reload_rows,
)
from meterlake.plans.staging import stage_retained_rows, stage_partitions, staged
from meterlake.session import materialize
from meterlake.sources.lake import Lake, with_layout_columns
from meterlake.tables import ARRIVED_TRIPS, RELOADED_TRIPS, silver_table

# Maximum date ranges in a pushed-down filter. Ranges with the smallest gaps are merged first.
_MAX_PUSHDOWN_RANGES = 64


def backfill_days(lake: Lake, reloads: DataFrame) -> DataFrame:
    """Replace each day's extracted trips with its latest reload in all layers, and return silver.

    Incrementally delivered trips are retained. A reload no newer than the stored one is a no-op.
    Only silver partitions containing a reloaded day are rewritten. With `daily_silver`, these are
    the days themselves; otherwise they are monthly partitions, whose other days are retained.
    """
    change_id = f"backfill {len(apply_pending_changes(lake))}"
    silver = silver_table(lake)
    days = get_latest_reload_times(reloads)
    if lake.is_stored(RELOADED_TRIPS):
        stored_days = get_latest_reload_times(
            lake.read(RELOADED_TRIPS)
        ).withColumnRenamed("reloaded_at", "known")
        days = days.join(stored_days, DAY_KEY, "left").filter(
            "known IS NULL OR known < reloaded_at"
        )
        days = materialize(days.drop("known"))
    if not (date_ranges := _covering_date_ranges(days)):
        return lake.read(silver)

    lake.replace(
        staged(RELOADED_TRIPS),
        select_reload_rows(reloads, days).select(*RELOADED_TRIPS.columns),
    )
    audit_dfs = [lake.read(staged(RELOADED_TRIPS))]
    if lake.is_stored(ARRIVED_TRIPS):
        audit_dfs.append(_filter_by_days(lake.read(ARRIVED_TRIPS), days, date_ranges))
    replacement_rows = union_all(
        cleanse(df).select(*silver.columns) for df in audit_dfs
    )

    affected_partitions = with_layout_columns(
        silver, days.withColumnRenamed("day", PICKUP)
    )
    month_filter = _any_of(
        F.col("pickup_month").between(
            date_literal(start.replace(day=1)), date_literal(end)
        )
        for start, end in date_ranges
    )
    month_rows = lake.spark.table(lake.declare(silver)).filter(month_filter)
    stage_partitions(lake, silver, replacement_rows, affected_partitions)
    if not lake.daily_silver:
        partition_rows = month_rows.join(
            affected_partitions, list(silver.partition_by), "semi"
        )
        retained_rows = with_day_key(partition_rows).join(days, DAY_KEY, "anti")
        stage_retained_rows(lake, silver, retained_rows.select(*silver.columns))

    silver_before = lake.read(silver)
    if has_gold(lake):
        removed_totals = preaggregate_trips(
            _filter_by_days(month_rows, days, date_ranges)
        )
    else:
        # Building gold requires a full scan of silver, so reuse it to total the replaced trips.
        silver_before = materialize(preaggregate_trips(silver_before))
        removed_totals = _filter_by_days(silver_before, days, date_ranges).drop("day")
    delta = materialize(
        preaggregate_trips(lake.read(staged(silver))).unionByName(
            negate_preaggregated_trips(removed_totals)
        )
    )
    commit_change(lake, change_id, RELOADED_TRIPS, delta, silver_before)
    return lake.read(silver)


def diff_reloads(audit_df: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return distinct trips on reloaded days whose row count changed in the latest reload."""
    days = get_latest_reload_times(reloads)
    snapshots = {
        "copies_before": _filter_by_days(audit_df, days, _covering_date_ranges(days)),
        "copies_after": select_reload_rows(reloads, days),
    }
    return compare_row_counts(snapshots, ["source", *TRIP_COLUMNS]).filter(
        "copies_before != copies_after"
    )


def _covering_date_ranges(days: DataFrame) -> list[tuple[date, date]]:
    """Cover `days` with up to `_MAX_PUSHDOWN_RANGES` inclusive ranges, minimizing extra dates."""
    dates = sorted(row.day for row in days.select("day").distinct().collect())
    gaps = [(dates[i] - dates[i - 1], i) for i in range(1, len(dates))]
    split_indices = sorted(
        i for gap, i in nlargest(_MAX_PUSHDOWN_RANGES - 1, gaps) if gap.days > 1
    )
    return [
        (dates[start], dates[stop - 1])
        for start, stop in pairwise([0, *split_indices, len(dates)])
        if start < stop
    ]


def _filter_by_days(
    trips: DataFrame, days: DataFrame, date_ranges: list[tuple[date, date]]
) -> DataFrame:
    """Filter trips to `days`, pushing `date_ranges` down to skip files for other dates."""
    candidates = trips.filter(
        _any_of(picked_up_between(*bounds) for bounds in date_ranges)
    )
    return with_day_key(candidates).join(days, DAY_KEY, "semi")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
