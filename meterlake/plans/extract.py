"""Extract a feed from its live API into core."""

import dataclasses
import logging
from itertools import count

from pyspark.sql import functions as F

from meterlake.errors import DataQualityError, MissingPageError
from meterlake.feeds import REPORTING_WINDOW, Feed, TripWindow
from meterlake.plans.core import LoadReport, load_core
from meterlake.plans.journal import Journal
from meterlake.sources.api import TripApi
from meterlake.sources.lake import Field, Lake, Table
from meterlake.sources.paged_feed import get_load_progress
from meterlake.sources.pages import page_index
from meterlake.sources.recorded import RecordedApi
from meterlake.tables import BATCH_NO, BODY, FETCH_ID, HTTP_STATUS, LOAD_ID, PAGE_OFFSET

log = logging.getLogger(__name__)

Endpoint = TripApi | RecordedApi

BATCH_PAGES = 400

_LOADED_STEP = "loaded"


def fetch_log_table(feed: Feed) -> Table:
    return Table(
        "landing",
        f"{feed.name}_fetches",
        f"Every request sent to the {feed.name} feed's API, with its answer.",
        (
            FETCH_ID,
            LOAD_ID,
            PAGE_OFFSET,
            Field("page_limit", "INT", "Records asked for."),
            Field("fetched_at", "TIMESTAMP_NTZ", "Time of the answer, in UTC."),
            HTTP_STATUS,
            BODY,
            Field(
                "page_rows", "INT", "Records in the answer; null if it is not usable."
            ),
            Field(
                "extraction_id", "BIGINT", "Load id under which the job was started."
            ),
            BATCH_NO,
        ),
        partition_by=("extraction_id", "batch_no"),
        external=True,
    )


def extract_feed(
    lake: Lake,
    api: Endpoint,
    load_id: int,
    window: TripWindow = REPORTING_WINDOW,
    *,
    strict: bool = False,
    accept_missing: bool = False,
    replace: bool = False,
    batch_pages: int = BATCH_PAGES,
) -> LoadReport:
    """Download the trips in `window` as load `load_id`, and load them into the feed's core table.

    A load ends at its first short page, whichever worker fetches it. Records that other workers
    fetched past that page are excluded and reported. A missing page fails the job, or with
    `accept_missing` ends the load and is reported. If `strict`, excess records, a missing page or
    a malformed value fails the job before anything is written to core.

    Responses are checkpointed `batch_pages` pages at a time, before decoding. A lost executor or
    a restart therefore repeats at most one batch of requests, and a failed core load repeats none.
    Reruns are idempotent: a load's trips are appended exactly once.
    """
    feed = api.feed
    journal = Journal(lake, f"extract {feed.name} load {load_id}")
    completed_steps = journal.steps()
    if _LOADED_STEP in completed_steps and not replace:
        log.info("%s feed: load %d is already in core", feed.name, load_id)
        return LoadReport(rows_loaded=0, pages=0, missing_pages=0)

    table = fetch_log_table(feed)
    is_in_load = page_index() < F.col("pages_reached")
    is_missing_page = (page_index() == F.col("pages_reached")) & ~F.col("is_finished")
    for batch_no in count():
        page_range = range(batch_no * batch_pages, (batch_no + 1) * batch_pages)
        step = f"downloaded {page_range} of size {api.page_size} from {window.start} to {window.end}"
        if step not in completed_steps:
            responses = api.download(lake.spark, window, load_id, page_range)
            lake.replace_partition(
                table, responses, extraction_id=load_id, batch_no=batch_no
            )
        batch_filter = (F.col("extraction_id") == load_id) & (
            F.col("batch_no") <= batch_no
        )
        fetches = lake.read(table).filter(batch_filter)
        load_progress = get_load_progress(
            fetches, fetches.filter("page_rows IS NOT NULL")
        )
        fetches = fetches.join(load_progress, "load_id")
        page_count, record_count, records_beyond_end, has_more_pages, missing_page = (
            fetches.agg(
                F.count(F.when(is_in_load, F.col("page_rows"))),
                F.sum(F.when(is_in_load, F.col("page_rows"))),
                F.sum(F.when(~is_in_load, F.col("page_rows"))),
                F.bool_or(
                    (F.col("pages_reached") == page_range.stop) & ~F.col("is_finished")
                ),
                F.max(
                    F.when(
                        is_missing_page,
                        F.struct("page_offset", "fetch_id", "http_status"),
                    )
                ),
            ).first()
        )
        log.info(
            "%s feed: %d pages with %d records so far",
            feed.name,
            page_count,
            record_count or 0,
        )
        # A batch that fails here is not recorded in the journal, so the next run retries it.
        if missing_page and (strict or not accept_missing):
            raise MissingPageError(
                f"{feed.name} feed: no page at offset {missing_page.page_offset}; "
                f"the last status was {missing_page.http_status}"
            )
        if records_beyond_end and strict:
            raise DataQualityError(
                f"{feed.name} feed: {records_beyond_end} records follow a short page"
            )
        journal.record(step)
        if not has_more_pages:
            break

    if records_beyond_end:
        log.warning(
            "%s feed: %d records lie beyond the end of their load",
            feed.name,
            records_beyond_end,
        )
    options = {"strict": strict, "replace": replace, "once": journal.job}
    report = load_core(
        lake, feed, fetches.filter(is_in_load | is_missing_page), window, **options
    )
    journal.record(_LOADED_STEP)
    return dataclasses.replace(report, records_beyond_end=records_beyond_end or 0)
