"""Paginate trips in a deterministic sort order."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP, Feed, TripWindow
from meterlake.functions.clock import micros_between, wall_clock, integer_divide
from meterlake.session import materialize

PAGE_SIZE = 50_000

# Number of slices to split a pickup time range into when searching for a page.
_SEARCH_SLICES = 1024
# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33
_MICROSECOND = timedelta(microseconds=1)


def pickup_sort_columns(
    pickup_column: str = PICKUP, dropoff_column: str = DROPOFF
) -> list[str]:
    """Return all trip columns as sort keys, pickup first, so that only identical trips tie."""
    return [
        pickup_column,
        dropoff_column,
        "vendor_id",
        "total_amount",
        "passenger_count",
    ]


def ordered_page(
    core_df: DataFrame,
    feed: Feed,
    window: TripWindow,
    offset: int,
    limit: int = PAGE_SIZE,
    max_extra_rows: int = 1_000_000,
) -> DataFrame:
    """Return up to `limit` trips in the window in pickup order, skipping the first `offset`.

    A plain OFFSET would pass all skipped rows through one task. Instead, counts per time slice
    narrow the pickup range containing the page until it has at most `max_extra_rows` other trips.
    Only that range is sorted, so a deep page is as cheap as the first.
    """
    if offset < 0 or limit < 1:
        raise ValueError(
            "the offset must not be negative, and the limit must be positive"
        )
    trips = core_df.filter(window.holds(feed.pickup, feed.dropoff))
    start, end = window.start, window.end
    while True:
        slices = _count_by_slice(trips, feed.pickup, start, end)
        page_slices, offset = _find_page_slices(slices, offset, limit)
        if not page_slices:
            return trips.limit(0)
        previous_range = (start, end)
        start = page_slices[0].first
        end = page_slices[-1].last
        trips = trips.filter(
            F.col(feed.pickup).between(wall_clock(start), wall_clock(end))
        )
        if (
            sum(time_slice.trips for time_slice in page_slices)
            <= limit + max_extra_rows
            or (start, end) == previous_range
        ):
            break

    sort_columns = pickup_sort_columns(feed.pickup, feed.dropoff)
    if offset <= max_extra_rows:
        return trips.orderBy(*sort_columns).offset(offset).limit(limit)
    # The offset is still large because many trips share a single pickup time.
    page = add_row_offset(trips, sort_columns).filter(
        F.col("row_offset").between(offset, offset + limit - 1)
    )
    return page.orderBy("row_offset").drop("row_offset")


def _count_by_slice(
    trips: DataFrame, pickup_column: str, start: datetime, end: datetime
) -> list[Row]:
    """Return the trip count and first and last pickup of each equal-width time slice, in order."""
    width_micros = (end - start) // _MICROSECOND // _SEARCH_SLICES + 1
    slice_index = integer_divide(
        micros_between(wall_clock(start), pickup_column), width_micros
    )
    # Trips with reversed timestamps may start after the window ends; they go in an overflow slice.
    slices = trips.groupBy(F.least(slice_index, F.lit(_SEARCH_SLICES))).agg(
        F.count("*").alias("trips"),
        F.min(pickup_column).alias("first"),
        F.max(pickup_column).alias("last"),
    )
    return sorted(slices.collect())


def _find_page_slices(
    slices: list[Row], offset: int, limit: int
) -> tuple[list[Row], int]:
    """Return the slices that overlap a page, and the page's offset within the first of them."""
    page_slices, row_count = [], 0
    for time_slice in slices:
        if not page_slices and time_slice.trips <= offset:
            offset -= time_slice.trips
        elif row_count < offset + limit:
            page_slices.append(time_slice)
            row_count += time_slice.trips
    return page_slices, offset


def add_row_offset(df: DataFrame, sort_columns: Sequence[str] = ()) -> DataFrame:
    """Prepend a consecutive, zero-based `row_offset`, ordered by `sort_columns` if given.

    Rows are range-partitioned, then sorted and numbered within each partition. Materializing them
    keeps partition bounds stable across retries. Each partition's row numbers are then offset by
    the row count of the preceding partitions.

    A row's position in its input partition is the final tiebreaker, so many equal rows can span
    multiple partitions. A retried task must therefore see its rows in the same order, as a scan does.
    """
    indexed = df.withColumn("place", F.monotonically_increasing_id())
    if sort_columns:
        indexed = indexed.orderBy(*sort_columns, "place").withColumn(
            "place", F.monotonically_increasing_id()
        )
    partitioned = materialize(indexed).withColumn(
        "range_no", F.shiftright("place", _ROW_BITS)
    )
    # This unpartitioned window processes only one row per Spark partition.
    preceding_count = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", preceding_count.alias("preceding"))
    )
    row_offset = F.col("preceding") + F.col("place") % (1 << _ROW_BITS)
    return partitioned.join(F.broadcast(partition_offsets), "range_no").select(
        row_offset.alias("row_offset"), *df.columns
    )


def paginate(
    core_df: DataFrame, feed: Feed, window: TripWindow, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return all trips in the window with `row_offset` and `page_number` based on pickup order."""
    trips = core_df.filter(window.holds(feed.pickup, feed.dropoff))
    numbered = add_row_offset(trips, pickup_sort_columns(feed.pickup, feed.dropoff))
    page_number = integer_divide(F.col("row_offset"), page_size) + 1
    return numbered.select(
        "row_offset", page_number.alias("page_number"), *core_df.columns
    )
