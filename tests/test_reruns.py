"""Tests for idempotency and crash recovery: reruns must match a single uninterrupted run."""

import pytest
from pyspark.sql import functions as F

from meterlake.audits.cleansing import reconcile_layers
from meterlake.errors import DataQualityError
from meterlake.feeds import FEEDS, GREEN, YELLOW
from meterlake.operators.aggregates import count_by_vendor_date
from meterlake.operators.cleansing import cleanse
from meterlake.plans import incremental
from meterlake.plans.backfill import backfill_days
from meterlake.plans.journal import Journal
from meterlake.plans.layers import build_layers, get_build_status, flag_daily_counts
from meterlake.queries import get_duckdb_sql
from meterlake.sources.dataset import Dataset
from meterlake.tables import GOLD_VENDOR_DAILY, layer_tables, silver_table
from tests.compare import assert_df_equal, row_multiset, run_duckdb
from tests.faults import crash_after_writes
from tests.made_up import create_audit_df, create_fetch_log_df, paged, trip

TRIPS = [trip(), trip(), trip("2023-02-02"), trip(amount=-1), trip(vendor=None)]


@pytest.fixture
def fetches(spark):
    return {feed: paged(spark, TRIPS, feed) for feed in FEEDS}


def snapshot_layers(lake) -> dict:
    return {
        role: row_multiset(lake.read(table))
        for role, table in layer_tables(lake).items()
    }


def test_journal_preserves_special_characters_and_isolates_jobs(reopen):
    special_chars = "../_a=b: 100% +é"
    for _ in range(2):
        Journal(reopen(), special_chars).record(special_chars, special_chars)
    assert Journal(reopen(), special_chars).steps() == {special_chars: special_chars}
    assert Journal(reopen(), "another job").steps() == {}


def test_build_is_idempotent(lake, reopen, fetches):
    build_layers(lake, fetches)
    initial_snapshot = snapshot_layers(lake)
    for target_lake in (lake, reopen()):
        build_layers(target_lake, fetches)
        assert snapshot_layers(target_lake) == initial_snapshot


def test_failed_task_stops_build(spark, lake, fetches):
    with pytest.raises(DataQualityError):
        build_layers(
            lake,
            {**fetches, GREEN: create_fetch_log_df(spark, [(0, None, 503)])},
            strict=True,
        )
    assert [bool(rows) for rows in snapshot_layers(lake).values()] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("writes", "runs"), [(3, "2222"), (6, "1222"), (8, "1122"), (10, "1112")]
)
def test_build_resumes_after_last_completed_task(reopen, fetches, writes, runs):
    with crash_after_writes(writes):
        build_layers(reopen(), fetches, build_id="nightly")
    lake = reopen()
    tables = layer_tables(lake)
    files_before = {
        role: sorted(lake.read(table).inputFiles()) for role, table in tables.items()
    }
    build_layers(lake, fetches, build_id="nightly")

    status = {row.task: row for row in get_build_status(lake, "nightly").collect()}
    assert "".join(str(status[role].finished_in_run) for role in tables) == runs
    assert [status[role].table_rows for role in tables] == [5, 5, 8, 3]
    for role, table in tables.items():
        is_unchanged = sorted(lake.read(table).inputFiles()) == files_before[role]
        assert is_unchanged == (status[role].finished_in_run == 1)


def test_reconciliation_detects_missing_duplicate_and_unexpected_rows(
    spark, lake, fetches
):
    def get_unbalanced_days() -> list[tuple]:
        days = reconcile_layers(lake).filter("NOT is_balanced").collect()
        return sorted((row.source, str(row.trip_date)) for row in days)

    build_layers(lake, fetches)
    assert get_unbalanced_days() == []
    extra_df = cleanse(create_audit_df(spark, [trip(), trip("2023-03-03")], GREEN.name))
    lake.append(silver_table(lake), extra_df)
    assert get_unbalanced_days() == [("green", "2023-03-03"), ("green", "2023-05-01")]
    lake.replace(
        GOLD_VENDOR_DAILY, flag_daily_counts(count_by_vendor_date(extra_df.limit(0)))
    )
    assert get_unbalanced_days()[2:] == [
        ("yellow", "2023-02-02"),
        ("yellow", "2023-05-01"),
    ]


@pytest.mark.parametrize("per_run", [1, 3])
def test_incremental_load_is_independent_of_windows_per_run(
    spark, reopen, datasets, per_run
):
    dataset = Dataset(spark, datasets["odd"])
    inputs = (YELLOW, dataset.core(YELLOW), dataset.load_windows())
    with crash_after_writes(1):
        incremental.load_windows(reopen(), *inputs)
    lake = reopen()
    while incremental.load_windows(lake, *inputs, max_windows=per_run):
        row_count = (
            incremental.window_progress(lake, YELLOW)
            .agg(F.max("table_rows"))
            .first()[0]
        )
    expected = run_duckdb(get_duckdb_sql("incremental_window_loads"), datasets["odd"])
    assert_df_equal(incremental.window_progress(lake, YELLOW), expected)
    loaded_df = lake.read(incremental.windowed_core_table(YELLOW)).drop("window_id")
    assert loaded_df.count() == row_count and row_multiset(loaded_df) <= row_multiset(
        dataset.core(YELLOW)
    )


@pytest.mark.parametrize("daily_silver", [False, True])
def test_backfill_is_idempotent_and_preserves_unaffected_files(
    spark, reopen, datasets, daily_silver
):
    lake = reopen(daily_silver=daily_silver)
    dataset = Dataset(spark, datasets["odd"])
    silver = silver_table(lake)
    unaffected_df = cleanse(create_audit_df(spark, [trip("2015-06-06")]))
    lake.replace(silver, dataset.clean_trips().unionByName(unaffected_df))
    unaffected_files = [
        file for file in lake.read(silver).inputFiles() if "2015-06" in file
    ]
    expected = run_duckdb(get_duckdb_sql("replace_reloaded_days"), datasets["odd"])
    for target_lake in (lake, reopen(daily_silver=daily_silver)):
        result_df = backfill_days(target_lake, dataset.reloads())
        assert_df_equal(result_df.filter("year(pickup_datetime) != 2015"), expected)
        assert unaffected_files and set(unaffected_files) < set(result_df.inputFiles())
    assert lake.describe(silver).first().comment == silver.comment
