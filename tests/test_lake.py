"""Tests for table registration, writes, metadata, compaction and publishing."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterlake.errors import ColumnMismatchError, LakeConflictError, ReconciliationError
from meterlake.feeds import GREEN, YELLOW, TripWindow
from meterlake.functions.clock import wall_clock
from meterlake.operators.cleansing import cleanse
from meterlake.plans import compaction
from meterlake.plans.dictionary import build_data_dictionary
from meterlake.plans.layers import build_gold, build_silver
from meterlake.plans.publish import PUBLISHED_TRIPS, publish_months
from meterlake.plans.sql_layer import create_business_view, run_sql
from meterlake.queries import layers, with_shared_relations
from meterlake.session import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    session_settings,
)
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import GOLD_VENDOR_DAILY, core_table, layer_tables, silver_table
from tests.compare import assert_df_equal, row_multiset, run_duckdb
from tests.faults import SimulatedCrash
from tests.made_up import at, create_audit_df, create_core_df, trip

CORE_TABLE = core_table(YELLOW)
TRIPS = [
    trip(),
    trip(),
    trip("2023-03-12 02:30", vendor=None),
    trip(None, None, None, None),
]


def test_append_matches_columns_by_name(spark, lake):
    core_df = create_core_df(spark, TRIPS)
    lake.append(CORE_TABLE, core_df)
    lake.append(
        CORE_TABLE,
        core_df.select(*(F.col(c).alias(c.upper()) for c in reversed(core_df.columns))),
    )
    assert row_multiset(lake.read(CORE_TABLE)) == row_multiset(core_df.union(core_df))


@pytest.mark.parametrize(
    "alter",
    [lambda df: df.drop("vendor_id"), lambda df: df.withColumn("tip", F.lit(1))],
)
def test_writes_reject_mismatched_columns(spark, lake, alter):
    core_df = create_core_df(spark, TRIPS)
    lake.append(CORE_TABLE, core_df)
    for write in (lake.append, lake.replace):
        with pytest.raises(ColumnMismatchError):
            write(CORE_TABLE, alter(core_df))
    assert row_multiset(lake.read(CORE_TABLE)) == row_multiset(core_df)


@pytest.mark.parametrize("mode", ["STATIC", "DYNAMIC"])
def test_replace_ignores_and_preserves_session_overwrite_mode(spark, lake, mode):
    silver = silver_table(lake)
    config_key = "spark.sql.sources.partitionOverwriteMode"
    with session_settings(spark, {config_key: mode}):
        lake.replace(silver, cleanse(create_audit_df(spark, TRIPS)))
        lake.replace_partitions(silver, cleanse(create_audit_df(spark, [trip()])))
        assert lake.read(silver).count() == 2
        lake.replace(silver, cleanse(create_audit_df(spark, [trip()])))
        assert lake.read(silver).count() == 1
        assert spark.conf.get(config_key) == mode


def test_failed_overwrite_preserves_silver_rows(spark, lake):
    silver = silver_table(lake)
    clean_df = materialize(cleanse(create_audit_df(spark, TRIPS)))
    lake.replace(silver, clean_df)
    with pytest.raises(Exception, match="unreadable"):
        lake.replace(
            silver, clean_df.withColumn("vendor_id", F.raise_error("unreadable"))
        )
    assert lake.read(silver).count() == 3


def test_skewed_month_is_written_by_multiple_tasks(spark, lake):
    sparse_df = cleanse(create_audit_df(spark, [trip("2023-02-02")]))
    skewed_time = at("2023-05-01")
    time_cols = {
        "pickup_datetime": wall_clock(skewed_time),
        "dropoff_datetime": wall_clock(skewed_time),
    }
    literal_cols = {
        "vendor_id": F.lit("2"),
        "passenger_count": F.lit(1),
        "source": F.lit("yellow"),
    }
    skewed_df = spark.range(0, 400_000, 1, 8).select(F.rand(0).alias("total_amount"))
    lake.replace(
        silver_table(lake),
        skewed_df.withColumns(time_cols | literal_cols).unionByName(sparse_df),
    )
    files = lake.read(silver_table(lake)).inputFiles()
    assert sum("=2023-02" in file for file in files) == 1
    assert sum("=2023-05" in file for file in files) > 1


def test_only_low_volume_months_are_repartitioned_on_write(spark, lake):
    end_of_day = "T23:59:59.999999"
    pickups = [
        f"2024-01-31{end_of_day}",
        "2024-02-01",
        f"2024-02-29{end_of_day}",
        "2024-03-01",
    ]
    trips = [trip(pickup) for pickup in pickups]
    for _ in range(3):
        lake.append(CORE_TABLE, create_core_df(spark, trips).coalesce(1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        silver_df = build_silver(
            lake, busy=TripWindow(at("2024-02-10"), at("2024-02-11"))
        )
    assert row_multiset(silver_df) == row_multiset(
        cleanse(create_audit_df(spark, trips * 3)).select(*silver_df.columns)
    )
    files = silver_df.inputFiles()
    assert [
        sum(f"=2024-0{month}" in file for file in files) for month in (1, 2, 3)
    ] == [1, 3, 1]


@pytest.mark.parametrize("daily_silver", [False, True])
def test_reopened_lake_discovers_tables_and_partitioning(spark, reopen, daily_silver):
    writer_lake = reopen(daily_silver=daily_silver)
    reader_lake = reopen()
    clean_df = cleanse(create_audit_df(spark, TRIPS)).select(
        *silver_table(writer_lake).columns
    )
    writer_lake.replace(silver_table(writer_lake), clean_df)
    assert row_multiset(reader_lake.read(silver_table(reader_lake))) == row_multiset(
        clean_df
    )


def test_reopened_lake_preserves_managed_table_type(spark, lake, reopen):
    lake.append(CORE_TABLE, create_core_df(spark, TRIPS))
    build_silver(lake)
    gold_rows = row_multiset(build_gold(lake))
    reopened_lake = reopen()
    table_types_df = build_data_dictionary(
        reopened_lake, layer_tables(reopened_lake)
    ).select("table_role", "is_external")
    assert all(
        row.is_external == row.table_role.startswith("core")
        for row in table_types_df.collect()
    )
    assert row_multiset(reopened_lake.read(GOLD_VENDOR_DAILY)) == gold_rows
    reopened_lake.replace(
        GOLD_VENDOR_DAILY, materialize(lake.read(GOLD_VENDOR_DAILY).limit(0))
    )
    assert reopen().read(GOLD_VENDOR_DAILY).isEmpty()


def test_existing_silver_partitioning_cannot_be_changed(spark, lake, reopen):
    lake.replace(silver_table(lake), cleanse(create_audit_df(spark, TRIPS)))
    with pytest.raises(LakeConflictError):
        reopen(daily_silver=True)


def test_comments_and_partition_values_cannot_inject_sql(spark, lake):
    payload = "it's {a} \\ ${spark.app.name} :x '); --"
    table = Table(
        "gold",
        "t",
        payload,
        (Field("id", "BIGINT", payload), Field("p", "STRING", payload)),
        ("p",),
    )
    lake.replace_partition(table, spark.range(1), p=payload)
    assert lake.read(table).collect() == [(0, payload)]
    assert lake.describe(table).first().comment == payload
    with pytest.raises(ValueError, match="prefix"):
        Lake(spark, lake.root, prefix="a; DROP")


def test_reload_preserves_data_dictionary(spark, datasets):
    rows = layers.table_metadata(spark, datasets["odd"]).collect()
    assert len(rows) == 20
    assert all(row.column_comment.strip() and row.table_comment.strip() for row in rows)
    assert all(row.is_external == row.table_role.startswith("core") for row in rows)
    assert sorted(
        row[2:0:-1] + row[3:4] for row in rows if row.table_role == "silver"
    ) == [
        (1, "vendor_id", "string"),
        (2, "pickup_datetime", "timestamp_ntz"),
        (3, "dropoff_datetime", "timestamp_ntz"),
        (4, "total_amount", "double"),
        (5, "passenger_count", "int"),
        (6, "source", "string"),
    ]


def test_business_view_queries_bind_parameters_as_literals(spark, lake):
    audit_df = create_audit_df(spark, TRIPS).union(
        create_audit_df(spark, TRIPS, GREEN.name)
    )
    lake.replace(silver_table(lake), cleanse(audit_df))
    view = create_business_view(lake)
    assert all(column.description for column in spark.catalog.listColumns(view))
    vendor_sql = f"SELECT * FROM {view} WHERE VendorID = :vendor"
    assert run_sql(lake, vendor_sql, {"vendor": "1"}).count() == 2
    assert run_sql(lake, vendor_sql, {"vendor": "1' OR '1' = '1"}).count() == 0
    payload = "\\' ${spark.app.name} :text --"
    assert run_sql(lake, "SELECT :text", {"text": payload}).first()[0] == payload
    pickup_sql = f"SELECT * FROM {view} WHERE tpep_pickup_datetime = :moment"
    assert run_sql(lake, pickup_sql, {"moment": at("2023-03-12 02:30")}).count() == 1


@pytest.fixture
def scattered(spark, lake):
    for _ in range(3):
        lake.append(CORE_TABLE, create_core_df(spark, TRIPS))
    return row_multiset(lake.read(CORE_TABLE))


def test_compaction_merges_files_and_preserves_rows_and_metadata(
    lake, reopen, scattered
):
    metadata_before = lake.describe(CORE_TABLE).drop("location").first()
    report = compaction.compact(lake, CORE_TABLE)
    assert (report.rows, report.files_after) == (12, 1) and report.files_before >= 3
    assert row_multiset(lake.read(CORE_TABLE)) == scattered
    assert lake.describe(CORE_TABLE).drop("location").first() == metadata_before
    assert compaction.compact(lake, CORE_TABLE).retired_folder is None
    assert len(reopen().read(CORE_TABLE).inputFiles()) == 1


def test_interrupted_compaction_preserves_rows(lake, reopen, scattered, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedCrash

    monkeypatch.setattr(lake, "move_to", simulate_crash)
    with pytest.raises(SimulatedCrash):
        compaction.compact(lake, CORE_TABLE)
    assert row_multiset(reopen().read(CORE_TABLE)) == scattered
    assert compaction.compact(reopen(), CORE_TABLE).files_after == 1


def test_compaction_detects_concurrent_append(
    spark, lake, reopen, scattered, monkeypatch
):
    def simulate_concurrent_append(*_):
        reopen().append(CORE_TABLE, create_core_df(spark, [trip()]))
        return 1

    monkeypatch.setattr(compaction.storage, "total_bytes", simulate_concurrent_append)
    with pytest.raises(ReconciliationError):
        compaction.compact(lake, CORE_TABLE)
    assert lake.read(CORE_TABLE).count() == scattered.total() + 1


def test_published_partitions_match_manifest(spark, lake, data_dir):
    publish_months(lake, cleanse(create_audit_df(spark, [trip("1999-09-09")])))
    manifest_df = publish_months(lake, Dataset(spark, data_dir).clean_trips())
    reference_sql = with_shared_relations("""
        SELECT source, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
               sum(total_amount) AS revenue, min(pickup_datetime) AS first_pickup,
               max(pickup_datetime) AS last_pickup
        FROM silver GROUP BY ALL
    """)
    assert_df_equal(manifest_df.drop("data_files"), run_duckdb(reference_sql, data_dir))
    root = Path(lake.location(PUBLISHED_TRIPS).removeprefix("file:"))
    assert len(list(root.glob("*/*"))) == manifest_df.count()
    for entry in manifest_df.take(2):
        partition_dir = (
            root / f"feed={entry.source}" / f"pickup_month={entry.pickup_month}"
        )
        partition_df = spark.read.parquet(str(partition_dir))
        assert (partition_df.columns, partition_df.count()) == (
            silver_table(lake).columns,
            entry.trips,
        )
        assert len(partition_df.inputFiles()) == entry.data_files


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "stage")


def test_append_ignores_orphaned_task_output(spark, lake):
    lake.append(CORE_TABLE, create_core_df(spark, [trip()]))
    create_core_df(spark, TRIPS).write.parquet(
        f"{lake.location(CORE_TABLE)}/_temporary/0/task_0_m_000000"
    )
    lake.append(CORE_TABLE, create_core_df(spark, [trip()]))
    assert lake.read(CORE_TABLE).collect() == [trip(), trip()]


def test_rejects_table_name_registered_at_another_location(spark, lake, tmp_path):
    lake.append(CORE_TABLE, create_core_df(spark, TRIPS))
    with pytest.raises(LakeConflictError):
        Lake(spark, str(tmp_path / "other"), lake.prefix).replace(
            CORE_TABLE, create_core_df(spark, [])
        )
    with pytest.raises(LakeConflictError):
        lake.declare(CORE_TABLE, str(tmp_path / "other"))
    assert lake.read(CORE_TABLE).count() == len(TRIPS)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_supports_file_formats_and_special_characters_in_root(
    spark, tmp_path, file_format
):
    lake = Lake(
        spark,
        f"{tmp_path}/the lake's 100%/",
        f"{file_format}_",
        file_format=file_format,
    )
    for _ in range(2):
        lake.append(CORE_TABLE, create_core_df(spark, TRIPS))
    assert compaction.compact(lake, CORE_TABLE).files_after == 1
    assert build_silver(lake).count() == 6
    assert all(
        file.endswith(file_format) for file in lake.read(CORE_TABLE).inputFiles()
    )
