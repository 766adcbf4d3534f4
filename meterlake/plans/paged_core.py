"""Load core in resumable batches, so each page is loaded exactly once despite interruptions.

Each batch writes one partition of the trips table and one of the page ledger. It is committed only
once recorded in the journal or a streaming checkpoint. An uncommitted batch is retried with the
same batch number, overwriting any partial output of the earlier attempt.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import REPORTING_WINDOW, Feed, TripWindow
from meterlake.operators.joins import join_null_safe
from meterlake.operators.slicing import scan_split_settings, split_by_range
from meterlake.plans.journal import Journal
from meterlake.session import LARGE_VALUE_READ_SETTINGS, cached, session_settings
from meterlake.sources.lake import Lake, Table
from meterlake.sources.pages import (
    PAGE_KEY,
    pages,
    explode_trips_in_window,
    typed_trips,
)
from meterlake.tables import (
    BATCH_NO,
    FETCH_ID,
    LOAD_ID,
    PAGE_OFFSET,
    RECORD_NO,
    core_fields,
)


@dataclass(frozen=True)
class PagedCore:
    """A core table that tracks each row's source page, plus its ledger of loaded pages."""

    lake: Lake
    feed: Feed
    label: str = "paged"

    @property
    def trips(self) -> Table:
        return Table(
            "core",
            f"{self.feed.name}_{self.label}_trips",
            f"Uncleansed trips of the {self.feed.name} feed, each with the place it came from.",
            (LOAD_ID, PAGE_OFFSET, RECORD_NO, *core_fields(self.feed), BATCH_NO),
            partition_by=("batch_no",),
            external=True,
        )

    @property
    def ledger(self) -> Table:
        return Table(
            "control",
            f"{self.feed.name}_{self.label}_pages",
            f"Pages whose records are in {self.trips.name}.",
            (LOAD_ID, PAGE_OFFSET, FETCH_ID, BATCH_NO),
            partition_by=("batch_no",),
            external=True,
        )

    def not_stored(self, requests: DataFrame, batch_no: int) -> DataFrame:
        """Return the `requests` whose pages were not loaded by a batch before `batch_no`."""
        if batch_no == 0:
            return requests
        loaded_pages = self.lake.read(self.ledger).filter(F.col("batch_no") < batch_no)
        # Push down key range filters so the ledger scan skips unrelated loads and offsets.
        key_ranges = requests.agg(
            *(F.array(F.min(key), F.max(key)) for key in PAGE_KEY)
        ).first()
        for key, (low, high) in zip(PAGE_KEY, key_ranges, strict=True):
            loaded_pages = loaded_pages.filter(F.col(key).between(low, high))
        return join_null_safe(
            requests, loaded_pages.select(*PAGE_KEY), PAGE_KEY, "anti"
        )

    def store(self, new_pages: DataFrame, window: TripWindow, batch_no: int) -> None:
        """Write the typed `trips` of `new_pages` and their ledger entries as batch `batch_no`."""
        trips = explode_trips_in_window(new_pages, self.feed, window)
        self.lake.replace_partition(self.trips, trips, batch_no=batch_no)
        ledger_entries = new_pages.select(
            *PAGE_KEY, "fetch_id", F.lit(batch_no).alias("batch_no")
        )
        self.lake.replace_partitions(self.ledger, ledger_entries)


def load_resumably(
    core: PagedCore,
    fetches: DataFrame,
    window: TripWindow = REPORTING_WINDOW,
    batches: int = 8,
) -> int:
    """Load the pages in `fetches` that are not yet stored, and return the number loaded.

    The fetch log is processed in `batches` ranges of fetch IDs, so an interruption loses at most
    one batch of work. The earliest usable fetch of each page is loaded. Failures are raised.
    """
    spark = core.lake.spark
    journal = Journal(core.lake, f"load {core.trips.name}")
    batch_no, total_pages = len(journal.steps()), 0
    for batch in split_by_range(fetches, "fetch_id", batches):
        new_pages = pages(
            core.not_stored(batch, batch_no), trips=typed_trips(core.feed)
        )
        with session_settings(
            spark, LARGE_VALUE_READ_SETTINGS | scan_split_settings(spark, batches)
        ), cached(new_pages):
            if page_count := new_pages.count():
                core.store(new_pages, window, batch_no)
                journal.record(f"batch {batch_no}")
                batch_no, total_pages = batch_no + 1, total_pages + page_count
    return total_pages
