"""Comparing a query's result with what DuckDB makes of the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` over views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_multiset(df: DataFrame) -> Counter:
    """The rows of `df` with their numbers of copies."""
    return Counter(map(tuple, df.collect()))


def assert_df_equal(df: DataFrame, expected: pa.Table, ordered: bool = False) -> None:
    """Same names, types and rows. Doubles may differ by the order in which they were summed."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        doubles_last = sorted(
            actual.schema, key=lambda field: pa.types.is_float64(field.type)
        )
        order = [(field.name, "ascending") for field in doubles_last]
        actual, expected = actual.sort_by(order), expected.sort_by(order)
    if actual.columns == expected.columns:
        return
    for got, wanted in zip(to_tuples(actual), to_tuples(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
