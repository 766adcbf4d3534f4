"""SparkSession configuration and scratch storage shared by the driver and executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_PARTITION_BYTES = 64 << 20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCKS = WeakKeyDictionary()

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # API pages and exports compress 10x and are expensive to parse, so split small files too.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Limit memory use for multi-megabyte rows such as API pages. By default, Spark reads 4,096 rows per
# batch and sends 64 MB batches to Python, and Parquet buffers 100 rows before its first size check.
LARGE_VALUE_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.orc.columnarReaderBatchSize": "4",
}
LARGE_VALUE_WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.orc.columnarWriterBatchSize": "4",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Values from spark-submit or `settings` override the SQL defaults."""
    builder = SparkSession.builder.appName("meterlake").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Settings are session-wide, so a lock serializes these blocks across threads sharing a session.
    """
    with _SETTINGS_LOCKS.setdefault(spark, RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Build a file scan that always runs with `settings`, without affecting other scans.

    A scan uses the settings of the session that created it, so this one is built in a cloned
    session. A union with an empty DataFrame, which the optimizer removes, rebinds it to `spark`.
    """
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return (
        spark.range(1)
        .limit(0)
        .drop("id")
        .unionByName(scan(clone), allowMissingColumns=True)
    )


def shuffle_parallelism_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that give a shuffle of `df` enough partitions to use every core.

    The result is empty if the input is large enough to do so at the default partition size.
    """
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    partition_bytes = input_bytes // (
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    if partition_bytes >= _DEFAULT_PARTITION_BYTES:
        return {}
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            max(partition_bytes, 1 << 20)
        )
    }


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the block exits. Lineage is preserved, so lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached plan.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique folder under `spark.checkpoint.dir` that is deleted on application exit.

    Only local mode may fall back to the system temp directory. A cluster needs storage that is
    shared by all executors and survives executor loss.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = f"{storage.qualify_path(spark, root)}/meterlake-{label}-{uuid.uuid4().hex}"
    storage.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet files and return a DataFrame that reads them.

    This truncates the lineage and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins. Shuffle files are cleaned up immediately after the write, so a
    multi-step job only needs shuffle disk space for one step at a time.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python tuples, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
