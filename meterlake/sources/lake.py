"""Data lake catalog tables with declared schemas and comments, stored under one root."""

import atexit
import re
import secrets
from collections.abc import Iterable
from dataclasses import dataclass, field
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import ColumnMismatchError, LakeConflictError
from meterlake.session import (
    LARGE_VALUE_READ_SETTINGS,
    LARGE_VALUE_WRITE_SETTINGS,
    shuffle_parallelism_settings,
    scan_with_settings,
    create_scratch_folder,
    session_settings,
)
from meterlake.sources import storage

_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
# Hadoop commits all task output found under this attempt ID, which defaults to 0. A unique ID
# prevents an append from committing orphaned output from a killed application.
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
# Concurrent writers let a task write the few `bulk` partitions without sorting. Coalescing is
# disabled to spread the many small partitions across tasks, as file creation dominates their cost.
_CONCURRENT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_TABLE_DESCRIPTION_SCHEMA = (
    "type STRING, location STRING, comment STRING, "
    "columns ARRAY<STRUCT<name: STRING, type: STRUCT<name: STRING>, comment: STRING>>"
)


@dataclass(frozen=True)
class Field:
    """A column definition.

    A column with a `derived_from` SQL expression is used only for file layout. A `bulky` column
    may hold multi-megabyte values, so it is read and written in small batches.
    """

    name: str
    type: str
    comment: str
    derived_from: str | None = None
    bulky: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Dropping an external table does not delete its files."""

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    external: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the non-derived columns, which writers supply and readers receive."""
        return [column.name for column in self.fields if not column.derived_from]

    @property
    def settings(self) -> dict[str, str]:
        """The session settings required to read and write this table."""
        return (
            LARGE_VALUE_READ_SETTINGS | LARGE_VALUE_WRITE_SETTINGS
            if any(column.bulky for column in self.fields)
            else {}
        )


def quote_sql_string(value: object) -> str:
    """Quote a value as a SQL string literal for DDL clauses that don't accept parameter markers."""
    # Escape dollar signs too, because Spark substitutes ${...} even inside string literals.
    return (
        "'"
        + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
        + "'"
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str, exact: bool = False
) -> None:
    """Validate that the lowercased columns of `df` include `columns` and, if `exact`, no others."""
    actual = {name.lower() for name in df.columns}
    expected = set(columns)
    missing = sorted(expected - actual)
    extra = sorted(actual - expected) if exact else []
    if missing or extra:
        raise ColumnMismatchError(
            f"{label}: missing columns {missing}, extra columns {extra}"
        )


def with_layout_columns(table: Table, df: DataFrame) -> DataFrame:
    """Add the derived columns that determine the file layout of `table`."""
    derived_cols = [
        F.expr(c.derived_from).alias(c.name) for c in table.fields if c.derived_from
    ]
    return df.select("*", *derived_cols)


def _has_metastore(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


@dataclass
class Lake:
    """A lake with one namespace per layer, named `<prefix><layer>` and stored in `<root>/<layer>`.

    Tables are created on first use. Every write matches columns by name and inserts into the
    existing table, so comments are preserved across reloads.

    Silver is partitioned by pickup month, or by pickup date with `daily_silver`. Daily partitioning
    suits lakes with several files of data per day and allows single-day backfills. It must be
    chosen before the first write to silver and is persisted in a marker file.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    daily_silver: bool = False
    file_format: str = "parquet"
    _declared: set[str] = field(default_factory=set, init=False, repr=False)
    _declaring: RLock = field(
        default_factory=RLock, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w*", self.prefix, re.ASCII):
            raise ValueError(
                f"a prefix may hold letters, digits and '_' only: {self.prefix!r}"
            )
        self.root = storage.qualify_path(self.spark, self.root)
        marker = f"{self.root}/_daily_silver"
        if storage.exists(self.spark, marker):
            self.daily_silver = True
        elif self.daily_silver:
            if storage.is_nonempty_folder(self.spark, f"{self.root}/silver"):
                raise LakeConflictError(
                    f"silver under {self.root} is already laid out by month"
                )
            storage.create_marker(self.spark, marker)

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Lake":
        """Create an empty lake with isolated namespaces that is removed on application exit."""
        root = create_scratch_folder(spark, "lake")
        lake = cls(spark, root, prefix=f"scratch_{root[-12:]}_", **options)
        if _has_metastore(spark):
            atexit.register(lake._drop_namespaces)
        return lake

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, table: Table) -> str:
        """Return the namespace-qualified name of `table`."""
        return f"{self.namespace(table.layer)}.{table.name}"

    def describe(self, table: Table) -> DataFrame:
        """Return one row of catalog metadata: `type`, `location`, `comment` and `columns`."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.declare(table)} AS JSON"
        )
        return metadata.select(
            F.inline(F.array(F.from_json("json_metadata", _TABLE_DESCRIPTION_SCHEMA)))
        )

    def location(self, table: Table) -> str:
        """Return the storage location of `table`."""
        return self.describe(table).first().location

    def is_stored(self, table: Table) -> bool:
        """Return whether this or an earlier application has written `table` under the root."""
        return storage.is_nonempty_folder(self.spark, self._home(table))

    def move_to(self, table: Table, folder: str) -> None:
        """Point `table` at rewritten data in the sibling `folder`, leaving the old files in place."""
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION {quote_sql_string(folder)}"
        )
        storage.create_marker(self.spark, f"{folder}.published")
        self.spark.catalog.refreshTable(self.name(table))

    def create_layer(self, layer: str) -> str:
        """Create a layer's namespace if it does not exist, and return its name."""
        namespace = self.namespace(layer)
        folder = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {quote_sql_string(folder)}"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
        self._require_at(namespace, actual_location, folder)
        return namespace

    def declare(self, table: Table, location: str | None = None) -> str:
        """Create `table` if it does not exist, optionally over existing files, and return its name.

        Files written under the root by an earlier application are re-registered, so the lake
        also works with an in-memory catalog.
        """
        name = self.name(table)
        if not location and name in self._declared:
            return name
        with self._declaring:
            self.create_layer(table.layer)
            if not self.spark.catalog.tableExists(name):
                self._create(
                    table,
                    storage.qualify_path(self.spark, location or self._home(table)),
                )
            elif location:
                self._declared.add(name)
                self._require_at(name, self.location(table), location)
            self._declared.add(name)
        return name

    def read(self, table: Table) -> DataFrame:
        """Read `table` through the catalog."""
        name = self.declare(table)

        def scan(spark: SparkSession) -> DataFrame:
            return spark.table(name).select(*table.columns)

        return (
            scan_with_settings(self.spark, table.settings, scan)
            if table.settings
            else scan(self.spark)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to `table`. Missing or extra columns raise an error before any write."""
        self._insert(table, df, overwrite=None)

    def replace(
        self, table: Table, df: DataFrame, bulk: DataFrame | None = None
    ) -> None:
        """Overwrite `table` with the union of `df` and `bulk`.

        Use `bulk` for the few partitions that hold most rows. It is written without a shuffle,
        while `df` is first rebalanced by the partition columns.
        """
        self._insert(table, df, overwrite="static", bulk=bulk)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert(table, df, overwrite="dynamic")

    def replace_partition(
        self, table: Table, df: DataFrame, **partition: object
    ) -> None:
        """Overwrite one partition, even if `df` is empty. `df` must omit the partition columns."""
        columns = [name for name in table.columns if name not in partition]
        require_columns(df, columns, self.name(table), exact=True)
        spec = ", ".join(
            f"{name} = {quote_sql_string(value)}" for name, value in partition.items()
        )
        insert_sql = (
            f"INSERT OVERWRITE {self.declare(table)} PARTITION ({spec}) SELECT * FROM "
        )
        with session_settings(
            df.sparkSession, {**table.settings, _OVERWRITE_MODE_SETTING: "static"}
        ):
            escaped_sql = insert_sql.replace("{", "{{").replace("}", "}}")
            df.sparkSession.sql(escaped_sql + "{rows}", rows=df.select(*columns))
        self._refresh_after(table, df)

    def write_aside(self, table: Table, df: DataFrame, folder: str) -> None:
        """Stage `df` in a new `folder`, with the same file layout as an append to `table`."""
        output_df, settings = self._laid_out(table, df)
        with session_settings(df.sparkSession, settings):
            output_df.write.format(self.file_format).partitionBy(
                *table.partition_by
            ).save(folder)

    def take_in(self, table: Table, folder: str) -> None:
        """Move any remaining files staged by `write_aside` from `folder` into `table`."""
        name = self.name(table)
        table_location = self.location(table)
        staged_files = storage.data_files(self.spark, folder)

        def build_partition_clause(path: str) -> str:
            segments = (segment.partition("=") for segment in path.split("/")[:-1])
            values = (
                f"{key} = {quote_sql_string(unquote(value))}"
                for key, _, value in segments
            )
            return f"PARTITION ({', '.join(values)})"

        if table.partition_by and staged_files:
            partition_clauses = " ".join(set(map(build_partition_clause, staged_files)))
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        for path in staged_files:
            storage.move_file(
                self.spark, f"{folder}/{path}", f"{table_location}/{path}"
            )
        self.spark.catalog.refreshTable(name)

    def _require_at(self, name: str, actual: str, expected: str) -> None:
        if storage.qualify_path(self.spark, actual) != storage.qualify_path(
            self.spark, expected
        ):
            raise LakeConflictError(
                f"{name} already exists at {actual}, not at {expected}"
            )

    def _drop_namespaces(self) -> None:
        """Drop a scratch lake's namespaces to avoid stale entries in a persistent metastore."""
        if self.spark.sparkContext._jsc:
            for namespace in {name.partition(".")[0] for name in self._declared}:
                self.spark.sql(f"DROP SCHEMA IF EXISTS {namespace} CASCADE")

    def _home(self, table: Table) -> str:
        """Return the folder of the latest published rewrite of `table`, or its default folder."""
        layer_path = f"{self.root}/{table.layer}"
        marker_pattern = re.compile(rf"({table.name}\..+)\.published")
        matches = map(
            marker_pattern.fullmatch, storage.list_child_names(self.spark, layer_path)
        )
        return f"{layer_path}/{max((match[1] for match in matches if match), default=table.name)}"

    def _create(self, table: Table, folder: str) -> None:
        has_files = storage.is_nonempty_folder(self.spark, folder)
        column_defs = [
            f"{c.name} {c.type} COMMENT {quote_sql_string(c.comment)}"
            for c in table.fields
        ]
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({', '.join(column_defs)})",
            f"USING {self.file_format}",
            f"COMMENT {quote_sql_string(table.comment)}",
        ]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        # Older metastores cannot relocate a namespace, so existing files become an external table.
        if table.external or (has_files and _has_metastore(self.spark)):
            if not has_files:
                storage.make_folder(self.spark, folder)
            self.spark.sql(" ".join([*clauses, f"LOCATION {quote_sql_string(folder)}"]))
        elif has_files:
            self._attach_managed(table, " ".join(clauses), folder)
        else:
            self.spark.sql(" ".join(clauses))
        if table.partition_by and has_files:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _attach_managed(self, table: Table, create_sql: str, folder: str) -> None:
        """Create a managed table in an empty folder, as Spark requires, then point it at `folder`."""
        relocate_sql = f"ALTER SCHEMA {self.namespace(table.layer)} SET LOCATION"
        layer_path = f"{self.root}/{table.layer}"
        self.spark.sql(f"{relocate_sql} {quote_sql_string(f'{layer_path}/_empty')}")
        try:
            self.spark.sql(create_sql)
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} SET LOCATION {quote_sql_string(folder)}"
            )
        finally:
            self.spark.sql(f"{relocate_sql} {quote_sql_string(layer_path)}")

    def _as_stored(self, table: Table, df: DataFrame) -> DataFrame:
        require_columns(df, table.columns, self.name(table), exact=True)
        target_df = self.spark.table(self.declare(table))
        require_columns(
            target_df, [c.name for c in table.fields], self.name(table), exact=True
        )
        return with_layout_columns(table, df).select(*target_df.columns)

    def _laid_out(
        self, table: Table, df: DataFrame
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return `df` aligned to the schema and partitioning of `table`, and its write settings."""
        output_df = self._as_stored(table, df)
        if not table.partition_by:
            return output_df, table.settings
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return output_df.hint(
            "rebalance", *table.partition_by
        ), table.settings | shuffle_parallelism_settings(output_df)

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        overwrite: str | None,
        bulk: DataFrame | None = None,
    ) -> None:
        output_df, settings = self._laid_out(table, df)
        if bulk is not None:
            output_df = self._as_stored(table, bulk).union(output_df)
            settings = settings | _CONCURRENT_WRITE_SETTINGS
        commit_settings = {
            _OVERWRITE_MODE_SETTING: overwrite or "static",
            _ATTEMPT_ID_SETTING: str(secrets.randbits(31)),
        }
        with session_settings(df.sparkSession, settings | commit_settings):
            output_df.write.insertInto(self.name(table), overwrite=bool(overwrite))
        self._refresh_after(table, df)

    def _refresh_after(self, table: Table, written_df: DataFrame) -> None:
        """Refresh the stale file listing after a write from another session, such as a stream's."""
        if written_df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name(table))
