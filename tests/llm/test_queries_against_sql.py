import pytest

from meterlake.llm import queries
from tests.compare import assert_df_equal, run_duckdb


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "quality_verdicts", "secret_findings", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    expected = run_duckdb(queries.get_reference_sql(name), corpus_dir)
    assert_df_equal(
        getattr(queries, name)(spark, corpus_dir).select(*expected.column_names),
        expected,
    )
