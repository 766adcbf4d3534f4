"""Load a feed's pages into its core table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.errors import DataQualityError
from meterlake.feeds import REPORTING_WINDOW, Feed, TripWindow
from meterlake.operators.joins import KeyFilter
from meterlake.plans.staging import append_once
from meterlake.session import (
    LARGE_VALUE_READ_SETTINGS,
    create_local_df,
    session_settings,
)
from meterlake.sources import pages
from meterlake.sources.lake import Lake, Table
from meterlake.tables import LOAD_ID, PAGE_OFFSET, core_table

log = logging.getLogger(__name__)

# Maximum number of unusable page keys collected during a load. Finding more takes a second pass.
_NOTED_PAGES = 100_000


@dataclass(frozen=True)
class LoadReport:
    """What a load did. The missing pages themselves are listed in `missing_pages_table`.

    `records_beyond_end` counts what an extraction was sent after the end of a load, and left out.
    """

    rows_loaded: int
    pages: int
    missing_pages: int
    records_beyond_end: int = 0


def missing_pages_table(feed: Feed) -> Table:
    return Table(
        "quarantine",
        f"{feed.name}_missing_pages",
        f"Pages of the {feed.name} feed that were requested but had no usable answer when loaded.",
        (LOAD_ID, PAGE_OFFSET),
    )


def load_core(
    lake: Lake,
    feed: Feed,
    fetches: DataFrame,
    window: TripWindow = REPORTING_WINDOW,
    *,
    location: str | None = None,
    strict: bool = False,
    replace: bool = False,
    once: str | None = None,
) -> LoadReport:
    """Append the trips in `window` to the feed's core table, or overwrite it if `replace` is set.

    Core is an external table, at `location` if given, so it can be read by name or by path.
    Values are cast but not cleansed, and malformed ones become null. If `strict`, a missing page
    or a malformed value fails the load before any row is written. `once` is an optional idempotency
    key that ensures rows are appended exactly once across interruptions and retries.

    Records are pipelined from scan to write and counted with observed metrics.
    """
    table = core_table(feed)
    lake.declare(table, location)

    def write(target: Table, df: DataFrame) -> None:
        if replace:
            lake.replace(target, df)
        elif once is None:
            lake.append(target, df)
        elif not append_once(lake, target, df, once):
            # An earlier attempt wrote these rows. A no-op write collects the report's counts.
            df.write.format("noop").mode("append").save()

    with session_settings(fetches.sparkSession, LARGE_VALUE_READ_SETTINGS):
        if strict:
            _validate_fetches(fetches, feed)
        page_metrics = Observation()
        trip_metrics = Observation()
        irregular_offsets = pages.find_irregular_offsets(fetches)
        unusable_key = F.when(~F.col("usable"), F.concat_ws(" ", *pages.PAGE_KEY))
        top_unusable_keys = F.call_function(
            "approx_top_k", unusable_key, F.lit(_NOTED_PAGES), F.lit(_NOTED_PAGES)
        )
        responses = pages.deduplicate_successful_fetches(
            fetches, irregular_offsets, trips=pages.typed_trips(feed)
        )
        responses = responses.observe(
            page_metrics,
            F.count_if("usable").alias("pages"),
            F.count(unusable_key).alias("unusable"),
            top_unusable_keys["item"].alias("noted"),
        )
        trips = pages.explode_trips_in_window(responses, feed, window).select(
            *table.columns
        )
        write(table, trips.observe(trip_metrics, F.count("*").alias("rows")))
        missing_pages = _missing_pages(fetches, irregular_offsets, page_metrics.get)
        missing_metrics = Observation()
        write(
            missing_pages_table(feed),
            missing_pages.observe(missing_metrics, F.count("*").alias("pages")),
        )
    report = LoadReport(
        trip_metrics.get["rows"],
        page_metrics.get["pages"],
        missing_metrics.get["pages"],
    )
    level = logging.WARNING if report.missing_pages else logging.INFO
    log.log(level, "%s: %s", lake.name(table), report)
    return report


def _missing_pages(
    fetches: DataFrame, irregular_offsets: KeyFilter, page_metrics: dict
) -> DataFrame:
    """Return the keys of requested pages that have no usable HTTP 200 response."""
    unusable_keys = [
        tuple(map(int, key.split())) for key in page_metrics["noted"] if key
    ]
    if len(unusable_keys) == page_metrics["unusable"]:
        schema = "load_id BIGINT, page_offset BIGINT"
        unusable_pages = create_local_df(
            fetches.sparkSession, unusable_keys, schema
        ).coalesce(1)
    else:
        unusable_pages = pages.deduplicate_successful_fetches(
            fetches, irregular_offsets
        ).filter("NOT usable")
    failed_pages = irregular_offsets.rows.filter("answers = 0")
    return failed_pages.select(*pages.PAGE_KEY).union(
        unusable_pages.select(*pages.PAGE_KEY)
    )


def _validate_fetches(fetches: DataFrame, feed: Feed) -> None:
    summaries = pages.summarize_fetches(
        fetches, malformed=F.array_size(pages.malformed_values(feed))
    )
    counts = pages.deduplicate_fetches(summaries).agg(
        F.count_if(~F.col("usable")), F.sum("malformed")
    )
    missing_count, malformed_count = counts.first()
    if missing_count or malformed_count:
        raise DataQualityError(
            f"{feed.name} feed: {missing_count} missing pages and {malformed_count or 0} malformed values"
        )
