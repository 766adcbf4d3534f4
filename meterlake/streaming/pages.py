"""Streaming ingestion of API pages into the core layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.feeds import REPORTING_WINDOW, YELLOW, Feed, TripWindow
from meterlake.plans.paged_core import PagedCore
from meterlake.session import cached
from meterlake.sources.lake import Lake, Table
from meterlake.sources.pages import (
    PAGE_KEY,
    deduplicate_fetches,
    failure_details,
    summarize_fetches,
    typed_trips,
)
from meterlake.streaming.runner import Streams
from meterlake.tables import BATCH_NO, BODY, FETCH_ID, HTTP_STATUS, LOAD_ID, PAGE_OFFSET


def live_core_table(lake: Lake, feed: Feed) -> PagedCore:
    """Return the core table populated by a feed's fetch stream."""
    return PagedCore(lake, feed, label="live")


def unusable_fetches_table(feed: Feed) -> Table:
    return Table(
        "quarantine",
        f"{feed.name}_live_unusable_fetches",
        f"Streamed requests to the {feed.name} feed that got no whole array of records.",
        (FETCH_ID, LOAD_ID, PAGE_OFFSET, HTTP_STATUS, BODY, BATCH_NO),
        partition_by=("batch_no",),
    )


def ingest_pages(
    streams: Streams,
    fetches: DataFrame,
    feed: Feed = YELLOW,
    window: TripWindow = REPORTING_WINDOW,
) -> list[StreamingQuery]:
    """Ingest each page once, however late a duplicate arrives, and quarantine unusable fetches.

    The set of ingested pages grows with the data, so it is tracked in a ledger table rather than
    in the state store.
    """
    core = live_core_table(streams.lake, feed)
    quarantine = unusable_fetches_table(feed)
    failure_columns = failure_details()

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            summarize_fetches(batch, trips=typed_trips(feed), **failure_columns)
        ) as responses:
            unusable = responses.filter("NOT usable").select(
                "fetch_id", *PAGE_KEY, *failure_columns
            )
            streams.lake.replace_partition(quarantine, unusable, batch_no=batch_no)
            usable = responses.filter("usable").drop(*failure_columns)
            core.store(
                deduplicate_fetches(core.not_stored(usable, batch_no)), window, batch_no
            )

    return [streams.for_each_batch(core.trips, fetches, process_batch)]
