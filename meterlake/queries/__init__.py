"""Expose every job and report as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a directory of landed tables; see `meterlake.sources.dataset`. Jobs that write tables
use their own scratch lake, so these functions are safe to run at any time, for example to test a
job on a new extract before running it against the production lake.

Where a query can be expressed in plain SQL, `sql/<name>.sql` holds a DuckDB reference
implementation, and the tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = ("layers", "feeds", "audits", "reports", "models", "streams", "steps")


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_relations(sql: str) -> str:
    """Prepend the relations defined in `sql/_shared.sql` to make a statement self-contained."""
    return f"{_read_sql('_shared')}\nSELECT * FROM (\n{sql}\n)"


def get_duckdb_sql(query_name: str) -> str:
    """Return a query's DuckDB SQL, which reads from views named after the dataset's tables."""
    return with_shared_relations(_read_sql(query_name))


def list_duckdb_queries() -> list[str]:
    file_names = (
        file.name for file in resources.files(__name__).joinpath("sql").iterdir()
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if not name.startswith("_")
    )


def _read_sql(name: str) -> str:
    return (
        resources.files(__name__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
