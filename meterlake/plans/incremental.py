"""Incremental extraction over a schedule of windows, loading each trip exactly once.

Trips are assigned to windows by pickup time only, through the end of the window's last second.
Filtering on dropoff time as well would drop every trip that crosses a window boundary.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import Feed
from meterlake.functions.clock import wall_clock
from meterlake.operators.schedule import (
    join_spans,
    aggregate_by_span,
    split_windows_into_spans,
)
from meterlake.session import materialize
from meterlake.sources.lake import Field, Lake, Table
from meterlake.tables import core_fields

_WINDOW_ID = Field(
    "window_id", "BIGINT", "Extraction window, in the order of the schedule."
)
_SPAN_COLUMNS = ("day", "span_from", "span_until")


def windowed_core_table(feed: Feed) -> Table:
    return Table(
        "core",
        f"{feed.name}_windowed_trips",
        f"Uncleansed trips of the {feed.name} feed, each under the window that loaded it.",
        (*core_fields(feed), _WINDOW_ID),
        partition_by=("window_id",),
        external=True,
    )


def window_ledger_table(feed: Feed) -> Table:
    return Table(
        "control",
        f"{feed.name}_finished_windows",
        f"Extraction windows of the {feed.name} feed that have been loaded.",
        (
            _WINDOW_ID,
            Field("start_date", "TIMESTAMP_NTZ", "First moment of the window."),
            Field("end_date", "TIMESTAMP_NTZ", "Last second of the window."),
            Field("trips_covered", "BIGINT", "Trips picked up within the window."),
            Field(
                "trips_added",
                "BIGINT",
                "Those of them that no earlier window had loaded.",
            ),
        ),
        external=True,
    )


def load_windows(
    lake: Lake,
    feed: Feed,
    source: DataFrame,
    schedule: DataFrame,
    max_windows: int | None = None,
) -> int:
    """Load the pending windows in `schedule`, up to `max_windows`, and return the number loaded.

    Trips have no unique key, so overlaps are deduplicated by time span: each span is loaded by the
    first window that covers it. All windows in a run share one scan of the source. Each writes its
    own partition, which a retry overwrites, and all are committed to the ledger at the end.
    """
    core = windowed_core_table(feed)
    ledger = window_ledger_table(feed)
    completed = lake.read(ledger).select(*schedule.columns)
    pending = schedule.join(completed, "window_id", "anti")
    if max_windows is not None:
        pending = pending.orderBy("window_id").limit(max_windows)
    exclusive_end = F.col("end_date") + F.expr("INTERVAL 1 SECOND")
    window_count, min_start, max_end = pending.agg(
        F.count("*"), F.min("start_date"), F.max(exclusive_end)
    ).first()
    if not window_count:
        return 0

    windows = pending.withColumn("is_pending", F.lit(True)).unionByName(
        completed.withColumn("is_pending", F.lit(False))
    )
    window_spans = materialize(split_windows_into_spans(windows, exclusive_end))
    first_window = F.when(F.bool_and("is_pending"), F.min("window_id"))
    spans = aggregate_by_span(window_spans, first_window.alias("loaded_by"))
    pickup = F.col(feed.pickup)
    trips_in_range = source.filter(
        (pickup >= wall_clock(min_start)) & (pickup < wall_clock(max_end))
    )
    trips_with_span = join_spans(trips_in_range, spans, feed.pickup)

    new_trips = trips_with_span.filter("loaded_by IS NOT NULL").withColumnRenamed(
        "loaded_by", "window_id"
    )
    lake.replace_partitions(core, new_trips.select(*core.columns))

    is_new = F.col("loaded_by") == F.col("window_id")
    trip_counts = (
        window_spans.join(
            trips_with_span.groupBy(*_SPAN_COLUMNS, "loaded_by").count(),
            list(_SPAN_COLUMNS),
        )
        .groupBy("window_id")
        .agg(
            F.sum("count").alias("trips_covered"),
            F.sum(F.when(is_new, F.col("count"))).alias("trips_added"),
        )
    )
    # Write one row per window to a single file so the run is committed atomically.
    lake.append(
        ledger, pending.join(trip_counts, "window_id", "left").fillna(0).repartition(1)
    )
    return window_count


def window_progress(lake: Lake, feed: Feed) -> DataFrame:
    """Return trips covered, trips added and the cumulative row count per completed window."""
    # An unpartitioned window is safe: the ledger has only one row per scheduled run.
    table_rows = F.sum("trips_added").over(Window.orderBy("window_id"))
    return lake.read(window_ledger_table(feed)).select(
        "window_id", "trips_covered", "trips_added", table_rows.alias("table_rows")
    )
