"""Tests for the CLI. Each command reopens the lake to simulate a separate run."""

import json
import uuid
from dataclasses import replace

import pytest

from meterlake.cli import _api, main
from meterlake.inventory import all_tables
from meterlake.plans.extract import extract_feed
from meterlake.queries import all_queries, get_duckdb_sql
from meterlake.sources.api import ApiResponse
from tests.compare import assert_df_equal, run_duckdb
from tests.made_up import record, trip


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for the test lake; '{}' in arguments expands to the namespace prefix."""

    def run_command(*args: str) -> int:
        prefix = f"t{uuid.uuid4().hex[:12]}_"
        lake_args = ["--lake", str(tmp_path / "lake"), "--prefix", prefix]
        return main([*(arg.format(prefix) for arg in args), *lake_args])

    return run_command


@pytest.fixture
def select(spark, run, tmp_path):
    def run_query(query: str, *options: str):
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert run("sql", query, "--output", output_path, *options) == 0
        return spark.read.parquet(output_path)

    return run_query


def test_extract_loads_only_trips_within_window(run, select, monkeypatch):
    response = ApiResponse(
        200, json.dumps([record(trip("2024-02-02")), record(trip("2023-02-02"))])
    )

    def extract_offline(lake, api, *args, **kwargs):
        return extract_feed(
            lake, replace(api, transport=lambda *_: response), *args, **kwargs
        )

    monkeypatch.setattr("meterlake.cli.extract_feed", extract_offline)
    source_args = ("--feed", "yellow", "--url", "https://trips.invalid", "--lanes", "1")
    window_args = ("--start", "2024-01-01", "--end", "2024-12-31T23:59:59")
    assert run("extract", "--load-id", "1", *source_args, *window_args) == 0
    assert select("SELECT * FROM {}core.yellow_trips").collect() == [trip("2024-02-02")]


def test_build_live_runs_end_to_end_from_both_apis(run, select, monkeypatch, capsys):
    def fake_transport(url, headers, timeout):
        return ApiResponse(403, "") if "closed" in url else ApiResponse(200, body)

    body = json.dumps([record(trip())])
    monkeypatch.setattr(
        "meterlake.cli._api",
        lambda *args: replace(_api(*args), transport=fake_transport),
    )
    build_args = (
        "build-live",
        "--load-id",
        "1",
        "--lanes",
        "1",
        "--yellow-url",
        "https://a.invalid",
    )
    assert run(*build_args, "--green-url", "https://closed.invalid") == 1
    assert "the last status was 403" in capsys.readouterr().err
    assert run(*build_args, "--green-url", "https://b.invalid") == 0
    assert select("SELECT total_trips FROM {}gold.vendor_daily").collect() == [(1,)]


def test_builds_maintains_and_queries_lake(run, select, datasets, capsys):
    data_args = ("--data", datasets["small"])
    assert run("build", *data_args) == 0
    assert run("compact-core", "--feed", "yellow") == 0
    assert run("refine") == 0
    expected = run_duckdb(get_duckdb_sql("build_layers"), datasets["small"])
    assert_df_equal(select("SELECT * FROM {}gold.vendor_daily"), expected)
    vendor_query = (
        "SELECT DISTINCT vendorid FROM {}business.yellow_trips WHERE vendorid = :v"
    )
    assert select(vendor_query, "--param", "v", "2").collect() == [("2",)]

    assert run("fill", *data_args) == 0
    assert run("refine") == 0
    assert run("backfill", *data_args) == 0
    assert run("merge", *data_args, "--delivery-id", "june") == 0
    assert run("publish") == 0
    assert "data_files" in capsys.readouterr().out
    published_count = (
        select("SELECT sum(trips) AS trips FROM {}published.manifest").first().trips
    )
    assert published_count == select("SELECT * FROM {}silver.trips").count()


@pytest.mark.parametrize(
    ("unit", "core"), [("pages", "paged"), ("windows", "windowed")]
)
def test_resumable_load_is_idempotent_and_feeds_silver(
    run, select, datasets, capsys, unit, core
):
    for is_rerun in (False, True):
        assert run(f"load-{unit}", "--data", datasets["small"], "--feed", "green") == 0
        assert capsys.readouterr().out.startswith(f"0 {unit}") == is_rerun
    assert run("refine", "--core", core) == 0
    assert select("SELECT DISTINCT source FROM {}silver.trips").collect() == [
        ("green",)
    ]


def test_strict_build_exits_nonzero_on_missing_pages(run, datasets, capsys):
    assert run("build", "--data", datasets["odd"], "--strict") == 1
    assert "missing pages" in capsys.readouterr().err


def test_query_command_lists_and_runs_named_queries(spark, datasets, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in all_queries())
    assert main(["query", "cleansing_rule_counts", "--data", datasets["small"]]) == 0
    assert "rows_failing_alone" in capsys.readouterr().out


def test_analyzes_csv_files(spark, tmp_path, capsys):
    csv_path = tmp_path / "trips.csv"
    csv_path.write_text(
        "total_amount,passenger_count,tpep_pickup_datetime,tpep_dropoff_datetime\n"
        '"1,234.50",3,05/01/2023 12:05:00 AM,05/01/2023 12:15:00 AM\n'
    )
    assert main(["analyze", "--yellow", str(csv_path), "--green", str(csv_path)]) == 0
    assert "1,234.50" in capsys.readouterr().out


def test_tables_have_comments_and_unique_names(lake):
    tables = all_tables(lake)
    assert len({lake.name(table) for table in tables}) == len(tables)
    assert all(
        table.comment and all(c.comment for c in table.fields) for table in tables
    )
