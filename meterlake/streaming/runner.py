"""Start, drain and replay a lake's streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.operators.slicing import split_by_range
from meterlake.session import (
    LARGE_VALUE_READ_SETTINGS,
    LARGE_VALUE_WRITE_SETTINGS,
    cached,
    create_scratch_folder,
    session_settings,
)
from meterlake.sources.lake import Lake, Table
from meterlake.tables import BODY

_MAX_STATE_PARTITIONS = 200
# Small row groups let Spark split one landing file across several tasks.
_ROW_GROUP_BYTES = 4 << 20


def _has_body_column(df: DataFrame) -> bool:
    return BODY.name in df.columns


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes_per_batch: str | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries that write to a lake, each with a checkpoint under its root.

    With a trigger `interval` such as '5 minutes', queries run until stopped. Without one, they
    process all available data and terminate, to be restarted by a scheduler.

    Each state partition writes a file per batch, and batches are aggregated before they reach the
    state store, so `state_partitions` defaults to only half the core count. A query keeps the
    partition count from its first run.
    """

    lake: Lake
    interval: str | None = None
    state_partitions: int | None = None

    def append_to(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append rows exactly once via Spark's file sink, which must be the table's only writer."""
        writer = self._writer(table, df.select(*table.columns))
        table_name = self.lake.declare(table)
        # A query captures session settings at startup, so wait for other threads' overrides to end.
        with session_settings(self.lake.spark, table.settings):
            return writer.format(self.lake.file_format).toTable(table_name)

    def keep_current(
        self,
        table: Table,
        aggregates: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """After each batch, apply `finalize` to the running `aggregates` and overwrite `table`.

        The state store holds the aggregates, so retrying a batch after a crash is idempotent and
        late rows are never dropped. State grows with time periods and vendors, not with trips.
        """
        self.lake.declare(table)

        def overwrite_table(batch: DataFrame, _: int) -> None:
            # Materialize before overwriting to minimize the time the table is incomplete.
            with cached(batch):
                batch.count()
                self.lake.replace(table, finalize(batch))

        writer = (
            self._writer(table, aggregates)
            .outputMode("complete")
            .foreachBatch(overwrite_table)
        )
        cores = self.lake.spark.sparkContext.defaultParallelism
        num_partitions = self.state_partitions or min(
            max(cores // 2, 1), _MAX_STATE_PARTITIONS
        )
        with session_settings(
            self.lake.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.start()

    def for_each_batch(
        self,
        table: Table,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch and its number to `process_batch`, which must be idempotent."""
        self.lake.declare(table)
        with session_settings(
            self.lake.spark, LARGE_VALUE_READ_SETTINGS if _has_body_column(df) else {}
        ):
            return self._writer(table, df).foreachBatch(process_batch).start()

    def drain(self, queries: Sequence[StreamingQuery]) -> None:
        """Wait for `queries` to terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(queries)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
                self.lake.spark.catalog.refreshTable(query.name)

    def _writer(self, table: Table, df: DataFrame) -> DataStreamWriter:
        checkpoint = f"{self.lake.root}/checkpoints/{table.layer}/{table.name}"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # Name the query after its table so that `drain` knows which table to refresh.
        writer = df.writeStream.queryName(self.lake.name(table))
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


StreamJob = Callable[[Streams, DataFrame], list[StreamingQuery]]


def replay(
    lake: Lake, job: StreamJob, history: DataFrame, order: str, num_deliveries: int = 3
) -> None:
    """Replay `history` through a streaming job, split into deliveries by the `order` column.

    The job is stopped after each delivery and resumes from its checkpoints for the next, as it
    would under a scheduler.
    """
    streams = Streams(lake)
    landing_dir = create_scratch_folder(lake.spark, "landing")
    stream = read_landing_stream(lake.spark, landing_dir, history.schema.toDDL())
    for delivery in split_by_range(history, order, num_deliveries):
        writer = delivery.write.options(
            **(LARGE_VALUE_WRITE_SETTINGS if _has_body_column(history) else {})
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            landing_dir, "append"
        )
        streams.drain(job(streams, stream))
