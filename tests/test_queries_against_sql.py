"""Tests comparing every query expressible in plain SQL with its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.queries import all_queries, list_duckdb_queries, get_duckdb_sql
from tests.compare import assert_df_equal, run_duckdb

ORDERED_QUERIES = {
    "average_by_hour",
    "first_rows",
    "hourly_passengers",
    "ordered_page",
    "sort_rows",
    "sql_hourly_passengers",
    "sql_monthly_revenue",
}
STREAMING_PREFIXES = ("stream_", "maintain_layers")


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def compare(name: str, dataset: str) -> None:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        expected = run_duckdb(get_duckdb_sql(name), datasets[dataset])
        assert_df_equal(
            all_queries()[name](cloned_session, datasets[dataset]),
            expected,
            ordered=name in ORDERED_QUERIES,
        )

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in items
    ]
    # Run streaming queries serially because PySpark sets up their callbacks without a lock.
    batch_pool = ThreadPoolExecutor(max_workers=3)
    stream_pool = ThreadPoolExecutor(max_workers=1)
    yield {
        (name, dataset): (
            stream_pool if name.startswith(STREAMING_PREFIXES) else batch_pool
        ).submit(compare, name, dataset)
        for name, dataset in cases
        if Path(datasets[dataset]).exists()
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "holes", "odd", "empty"])
@pytest.mark.parametrize("name", list_duckdb_queries())
def test_query_matches_duckdb(comparisons, name, dataset):
    if dataset == "holes" and (name, dataset) not in comparisons:
        pytest.skip("the samples include no odd folder")
    comparisons[name, dataset].result()
