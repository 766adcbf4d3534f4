"""Build the data dictionary from catalog metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.conform import union_all
from meterlake.sources.lake import Lake, Table


def build_data_dictionary(lake: Lake, tables_by_role: Mapping[str, Table]) -> DataFrame:
    """Return one row per column of the given tables, excluding layout columns.

    Data types, comments and the table type come from the catalog. Columns are numbered in
    declaration order, since the catalog moves partition columns to the end.
    """

    def describe_table(role: str, table: Table) -> DataFrame:
        column_no = F.array_position(F.lit(table.columns), F.lower("column.name")).cast(
            "int"
        )
        return (
            lake.describe(table)
            .withColumn("column", F.explode("columns"))
            .select(
                F.lit(role).alias("table_role"),
                F.lower("column.name").alias("column_name"),
                column_no.alias("column_no"),
                F.col("column.type.name").alias("data_type"),
                (F.col("type") == "EXTERNAL").alias("is_external"),
                F.col("column.comment").alias("column_comment"),
                F.col("comment").alias("table_comment"),
            )
            .filter("column_no > 0")
        )

    return union_all(
        describe_table(role, table) for role, table in tables_by_role.items()
    )
