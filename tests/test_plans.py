"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import YELLOW
from meterlake.plans import sql_layer
from meterlake.plans.backfill import diff_reloads
from meterlake.queries import all_queries, audits, feeds, reports, steps
from meterlake.session import create_local_df, session_settings
from meterlake.sources.dataset import RELOAD_SCHEMA, Dataset
from meterlake.sources.lake import Table
from meterlake.sources.pages import pages, record_count
from meterlake.tables import BODY, silver_table
from tests.made_up import at, trip


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    execution = df._jdf.queryExecution()
    return execution.executedPlan().toString().partition("\n+- == Initial Plan ==")[0]


def get_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def small(datasets) -> str:
    return datasets["small"]


def test_cleansing_and_window_filters_are_pushed_down_without_shuffle(
    spark, small, capsys
):
    plan = get_explain_output(Dataset(spark, small).clean_trips(), capsys)
    assert (
        plan.count("GreaterThanOrEqual(total_amount,0.0)") == 2
        and "Exchange" not in plan
    )
    plan = get_explain_output(steps.filter_window(spark, small), capsys)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01" in plan
    assert "LessThanOrEqual(lpep_dropoff_datetime,2023-05-31" in plan


def test_report_prunes_unused_columns(spark, small, capsys):
    plan = get_explain_output(reports.monthly_revenue_stats(spark, small), capsys)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["tpep_dropoff_datetime:string,total_amount:string"]


def test_above_average_flag_reuses_count_shuffle(spark, small):
    assert "ReusedExchange" in get_executed_plan(steps.flag_above_average(spark, small))


@pytest.mark.parametrize("query", [reports.fare_percentiles, audits.frequent_amounts])
def test_reused_counts_are_computed_once(spark, small, query):
    plan = get_executed_plan(query(spark, small))
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan


def test_fetches_are_parsed_once_and_deduplicated_before_shuffle(spark, small):
    plan = get_executed_plan(
        pages(Dataset(spark, small).fetches(YELLOW), page_rows=record_count())
    )
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial.*from_json", plan, re.DOTALL
    )


def test_records_are_shuffled_only_for_refetched_pages(spark, small):
    single_fetch_plan, _, refetch_plan = get_executed_plan(
        steps.cast_wire_values(spark, small)
    ).partition("Window [")
    assert single_fetch_plan.count("from_json") == refetch_plan.count("from_json") == 1
    assert (
        "LeftAnti" in single_fetch_plan and "hashpartitioning" not in single_fetch_plan
    )
    assert re.search(
        r"hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi", refetch_plan, re.DOTALL
    )


def test_small_parquet_batches_apply_to_pages_but_not_trips(spark, lake, small):
    def get_reader_batch_size(df: DataFrame) -> str:
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert df.sparkSession is spark
        conf = scan.relation().sparkSession().conf()
        return conf.get("spark.sql.parquet.columnarReaderBatchSize")

    dataset = Dataset(spark, small)
    table = Table("landing", "bodies", "Large pages.", (BODY,))
    body_col = F.repeat(F.col("id").cast("string"), 2_000_000).alias("body")
    lake.append(table, spark.range(0, 6, 1, 1).select(body_col))
    scans = (dataset.fetches(YELLOW), lake.read(table), dataset.core(YELLOW))
    assert list(map(get_reader_batch_size, scans)) == ["4", "4", "4096"]
    with session_settings(spark, {"parquet.block.size": "100000"}):
        lake.replace(table, spark.range(0, 6, 1, 1).select(body_col))
    (file,) = lake.read(table).inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 1


def test_date_filter_is_pushed_down_for_100_reloaded_days(spark, small, capsys):
    days = [str(date(2023, 1, 1) + timedelta(3 * n)) for n in range(100)]
    rows = [(at("2024-01-01"), "yellow", *trip(day)) for day in days]
    audit_df = Dataset(spark, small).audit_trips(YELLOW)
    changes_df = diff_reloads(audit_df, create_local_df(spark, rows, RELOAD_SCHEMA))
    pushed_filters = "".join(
        re.findall("PushedFilters: .*", get_explain_output(changes_df, capsys))
    )
    assert f"GreaterThanOrEqual(tpep_pickup_datetime,{days[-1]}" in pushed_filters
    deleted_count = changes_df.agg(F.sum("copies_before")).first()[0]
    assert (
        deleted_count
        == audit_df.where(F.expr("string(date(pickup_datetime))").isin(days)).count()
    )


def test_filter_on_csv_columns_does_not_reparse_lines(spark, small):
    raw_df = feeds.read_csv(spark, small)
    filtered_df = raw_df.where("length(vendorid) + length(total_amount) > 3")
    assert get_executed_plan(filtered_df).count("split(") == get_executed_plan(
        raw_df
    ).count("split(")


def test_sql_query_for_may_scans_one_partition(spark, lake, small):
    lake.replace(silver_table(lake), Dataset(spark, small).clean_trips())
    files = sql_layer.hourly_passengers(lake, month=5).inputFiles()
    assert files and all(
        "source=yellow/pickup_month=2023-05-01" in file for file in files
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ == reports.__name__
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, small, name):
    plan = get_executed_plan(all_queries()[name](spark, small))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
