"""Tests that merges, backfills and repairs produce the same layers as a full rebuild from core."""

import re
from collections import Counter
from contextlib import contextmanager

import pytest

from meterlake.audits.cleansing import reconcile_layers
from meterlake.feeds import YELLOW
from meterlake.operators.cleansing import cleanse
from meterlake.plans import fill, gold
from meterlake.plans.backfill import backfill_days
from meterlake.plans.layers import build_gold, build_silver, refine
from meterlake.plans.merge import merge_delivery
from meterlake.plans.sql_layer import create_business_view
from meterlake.reports.revenue import rollup
from meterlake.session import create_local_df
from meterlake.sources import storage
from meterlake.sources.dataset import ARRIVAL_SCHEMA, RELOAD_SCHEMA
from meterlake.streaming import trips as live
from meterlake.streaming.runner import replay
from meterlake.tables import (
    ARRIVED_TRIPS,
    GOLD_CHANGES,
    GOLD_REVENUE_ROLLUP,
    GOLD_VENDOR_DAILY,
    GOLD_VENDOR_MONTHLY,
    core_table,
    silver_table,
)
from tests.compare import row_multiset
from tests.faults import SimulatedCrash, crash_after_writes
from tests.made_up import at, create_audit_df, create_core_df, trip

SUPERSEDED_TRIPS = [trip(), trip(), trip(vendor="withdrawn"), trip("2023-03-03")]
UNCHANGED_TRIPS = [
    trip("2023-05-20"),
    trip("2023-05-20"),
    trip("2023-02-02"),
    trip(None),
]
NEW_TRIPS = [*[trip("2023-02-02")] * 6, trip(vendor=None), trip(amount=-1)]
RELOADED_TRIPS = [
    trip(amount=25),
    trip("2023-03-03", passengers=None),
    trip("2023-07-07"),
]
# One pickup date with duplicates, null and empty vendor IDs, and dropoffs in two months.
EDGE_CASE_TRIPS = [
    *[trip("2023-04-30 23:55", vendor=None, passengers=2.9)] * 2,
    trip("2023-04-30", vendor=None),
    trip("2023-04-30", vendor="", amount=0),
]


def deliver(lake, trips=NEW_TRIPS, delivery_id="monday"):
    rows = [(at("2023-08-01"), "yellow", *row) for row in trips]
    return merge_delivery(
        lake, create_local_df(lake.spark, rows, ARRIVAL_SCHEMA), delivery_id
    )


def backfill(lake, trips=RELOADED_TRIPS, reloaded_at="2023-08-02"):
    rows = [(at(reloaded_at), "yellow", *row) for row in trips]
    return backfill_days(lake, create_local_df(lake.spark, rows, RELOAD_SCHEMA))


@pytest.fixture
def built(spark, lake):
    lake.replace(
        core_table(YELLOW),
        create_core_df(spark, SUPERSEDED_TRIPS + UNCHANGED_TRIPS).coalesce(1),
    )
    refine(lake)
    return lake


@contextmanager
def counted_scans(lake):
    """Count how many writes inside the block scan each table, keyed by table name."""
    scan_counts = Counter()
    df_class = type(lake.spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scan_counts.update(set(re.findall(r"Relation spark_catalog\.([\w.]+)", plan)))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(write_spy))
        yield scan_counts


def assert_layers_match_trips(lake, trips):
    silver = silver_table(lake)
    clean_df = cleanse(create_audit_df(lake.spark, trips))
    expected = {
        silver: clean_df,
        GOLD_VENDOR_DAILY: gold.flag_daily_counts(gold.daily_counts(clean_df)),
        GOLD_VENDOR_MONTHLY: gold.flag_monthly_counts(gold.daily_counts(clean_df)),
        GOLD_REVENUE_ROLLUP: rollup(clean_df),
    }
    for table, expected_df in expected.items():
        assert row_multiset(lake.read(table)) == row_multiset(
            expected_df.select(*table.columns)
        ), table.name
    days = reconcile_layers(lake).collect()
    assert all(day.is_balanced for day in days) and sum(
        day.core_rows for day in days
    ) == len(trips)


@pytest.mark.parametrize(
    "jobs",
    [
        (deliver, backfill, deliver, backfill),
        (backfill, deliver, refine),
        (deliver, refine, backfill),
    ],
)
def test_jobs_in_any_order_match_full_rebuild(built, jobs):
    for job in jobs:
        job(built)
    assert_layers_match_trips(built, UNCHANGED_TRIPS + NEW_TRIPS + RELOADED_TRIPS)
    assert row_multiset(deliver(built).drop("change")) == row_multiset(
        built.read(GOLD_VENDOR_DAILY)
    )


def test_only_newer_reload_supersedes_stored_reload(built):
    backfill(built)
    backfill(built, [trip(vendor="stale")], "2023-08-01")
    backfill(built, [trip(vendor="newer")], "2023-08-03")
    assert_layers_match_trips(
        built, [*UNCHANGED_TRIPS, trip(vendor="newer"), *RELOADED_TRIPS[1:]]
    )


@pytest.mark.parametrize("writes", [3, 5, 8, 9])
def test_delivery_is_merged_exactly_once_after_crash(built, reopen, writes):
    with crash_after_writes(writes):
        deliver(built)
    reopened_lake = reopen()
    second_delivery = [trip("2023-04-04")]
    deliver(reopened_lake, second_delivery, "tuesday")
    change_types = {row.change for row in deliver(reopened_lake).collect()}
    assert change_types == {"inserted", "recounted", "reflagged", "unchanged"}
    assert_layers_match_trips(
        reopened_lake, SUPERSEDED_TRIPS + UNCHANGED_TRIPS + NEW_TRIPS + second_delivery
    )


def test_next_job_recovers_delivery_after_crash_between_file_moves(built, monkeypatch):
    original_move = storage.move_file

    def crash_after_first_silver_move(spark, source, target):
        original_move(spark, source, target)
        if "/silver/" in target:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "move_file", crash_after_first_silver_move)
        deliver(built)
    backfill(built)
    assert_layers_match_trips(built, UNCHANGED_TRIPS + NEW_TRIPS + RELOADED_TRIPS)


def test_backfill_recovers_from_crash_after_partition_is_truncated(
    built, reopen, monkeypatch
):
    def truncate_partition_and_crash(table, df):
        may_partition = {"source": "yellow", "pickup_month": "2023-05-01"}
        built.replace_partition(table, df.drop("source").limit(0), **may_partition)
        raise SimulatedCrash

    monkeypatch.setattr(built, "replace_partitions", truncate_partition_and_crash)
    with pytest.raises(SimulatedCrash):
        backfill(built)
    reopened_lake = reopen()
    backfill(reopened_lake)
    assert_layers_match_trips(reopened_lake, UNCHANGED_TRIPS + RELOADED_TRIPS)


def test_backfill_partition_overwrite_writes_only_reloaded_trips(built, monkeypatch):
    row_counts = []
    original_replace = built.replace_partitions

    def replace_partitions_spy(table, df):
        row_counts.append(df.count())
        original_replace(table, df)

    monkeypatch.setattr(built, "replace_partitions", replace_partitions_spy)
    backfill(built)
    assert row_counts == [2]
    assert_layers_match_trips(built, UNCHANGED_TRIPS + RELOADED_TRIPS)


def test_backfill_preserves_other_days_when_all_reloaded_trips_are_rejected(built):
    same_month_trips = [trip("2023-05-09", vendor=None)] * 2
    rejected_trips = [trip(amount=None), trip(minutes=None)]
    deliver(built, same_month_trips)
    backfill(built, [])
    backfill(built, [*rejected_trips, trip(None)])
    assert_layers_match_trips(
        built,
        UNCHANGED_TRIPS + SUPERSEDED_TRIPS[3:] + same_month_trips + rejected_trips,
    )


def test_backfill_recovers_from_crash_between_retained_file_moves(
    built, reopen, monkeypatch
):
    original_move = storage.move_file
    reloaded_trips = [*RELOADED_TRIPS, trip("2023-02-03")]

    def crash_after_first_silver_move(spark, source, target):
        original_move(spark, source, target)
        if "/silver/" in target:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "move_file", crash_after_first_silver_move)
        backfill(built, reloaded_trips)
    reopened_lake = reopen()
    backfill(reopened_lake, reloaded_trips)
    assert_layers_match_trips(reopened_lake, UNCHANGED_TRIPS + reloaded_trips)


def test_abandoned_backfill_does_not_duplicate_retained_days(built, reopen):
    with crash_after_writes(4):
        backfill(built)
    reopened_lake = reopen()
    unrelated_trips = [trip("2023-09-09")]
    backfill(reopened_lake, unrelated_trips)
    assert_layers_match_trips(
        reopened_lake, SUPERSEDED_TRIPS + UNCHANGED_TRIPS + unrelated_trips
    )


def test_backfill_scans_silver_once_for_retained_days_and_once_for_gold(built):
    deliver(built)
    with counted_scans(built) as scan_counts:
        backfill(built)
    assert [
        scan_counts[built.name(table)] for table in (silver_table(built), ARRIVED_TRIPS)
    ] == [2, 1]
    assert_layers_match_trips(built, UNCHANGED_TRIPS + NEW_TRIPS + RELOADED_TRIPS)


@pytest.mark.parametrize("has_daily_gold", [False, True])
def test_backfill_builds_missing_gold_tables_without_extra_scan(
    spark, lake, has_daily_gold
):
    lake.replace(
        core_table(YELLOW),
        create_core_df(
            spark, SUPERSEDED_TRIPS + UNCHANGED_TRIPS + EDGE_CASE_TRIPS
        ).coalesce(1),
    )
    build_silver(lake)
    if has_daily_gold:
        build_gold(lake)
    overnight_trips = [trip("2023-04-30 23:59", vendor=None)]
    with counted_scans(lake) as scan_counts:
        backfill(lake, RELOADED_TRIPS + overnight_trips)
    assert scan_counts[lake.name(silver_table(lake))] == 2
    assert_layers_match_trips(lake, UNCHANGED_TRIPS + RELOADED_TRIPS + overnight_trips)
    changes_df = lake.read(GOLD_CHANGES).selectExpr(
        "vendor_id", "string(trip_date)", "change"
    )
    assert set(row_multiset(changes_df)) == {
        (None, "2023-04-30", "recounted"),
        ("1", "2023-05-01", "recounted"),
        ("1", "2023-07-07", "inserted"),
    }


@pytest.mark.parametrize("trips", [[], UNCHANGED_TRIPS + NEW_TRIPS + EDGE_CASE_TRIPS])
def test_rebuild_scans_silver_once_for_all_gold_tables(spark, lake, trips):
    lake.replace(core_table(YELLOW), create_core_df(spark, trips).coalesce(1))
    with counted_scans(lake) as scan_counts:
        refine(lake)
    assert scan_counts[lake.name(silver_table(lake))] == 1
    assert_layers_match_trips(lake, trips)


def test_streamed_trips_propagate_to_gold_and_business_view(spark, built):
    view = create_business_view(built)
    assert spark.table(view).count() == 7
    rows = [(at("2023-08-01"), "yellow", *row) for row in NEW_TRIPS]
    replay(
        built,
        live.silver_trips,
        create_local_df(spark, rows, ARRIVAL_SCHEMA),
        "arrived_at",
        1,
    )
    assert spark.table(view).count() == 14
    assert_layers_match_trips(built, SUPERSEDED_TRIPS + UNCHANGED_TRIPS + NEW_TRIPS)


@pytest.mark.parametrize("writes", [1, 4])
def test_fill_core_inserts_only_missing_rows_and_is_idempotent(
    spark, lake, reopen, writes
):
    existing_trips = [
        trip(amount=30, vendor=""),
        trip(amount=7, vendor=None),
        trip(vendor="corrected"),
    ]
    timestamps = ("05/01/2023 12:00:00 PM", "05/01/2023 12:10:00 PM")
    export_rows = [
        ("", "1", amount, *timestamps) for amount in ("30", "", "8", "9", "9")
    ]
    schema = ", ".join(f"{name} STRING" for name in YELLOW.required_fields)
    exports = {
        YELLOW: create_local_df(
            spark, [*export_rows, ("corrected", "1", "21", *timestamps)], schema
        )
    }
    lake.replace(core_table(YELLOW), create_core_df(spark, existing_trips))
    with crash_after_writes(writes):
        fill.fill_core(lake, exports)
    reopened_lake = reopen()
    assert [fill.fill_core(reopened_lake, exports) for _ in range(2)] == [3, 0]
    inserted_rows = [
        ("yellow", *trip(amount=amount, vendor=None), "export") for amount in (9, 9, 8)
    ]
    expected = Counter(
        [*(("yellow", *row, "api") for row in existing_trips), *inserted_rows]
    )
    assert row_multiset(fill.read_core_with_origin(reopened_lake)) == expected
