"""Read a fetch log with the semantics of a client using offset pagination."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ColumnMismatchError
from meterlake.feeds import Feed, TripWindow
from meterlake.functions.structs import named_struct
from meterlake.functions.trips import is_true
from meterlake.operators.joins import KeyFilter
from meterlake.session import materialize
from meterlake.sources.pages import (
    PAGE_KEY,
    decode,
    page_index,
    pages,
    record_count,
    typed_fields,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedScan:
    """The records read from a feed, and the incomplete loads with their missing `next_page`."""

    records: DataFrame
    unfinished_loads: DataFrame


def find_load_boundaries(page_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the index of each load's `first_absent` page and `first_short` page, if any.

    The first missing page is either page 0 or follows a received page, so each page also emits a
    row for the next index. This needs two aggregations and no sort, regardless of load size.
    """
    is_short = F.col("page_rows") < F.col("page_limit")
    current_page = named_struct(
        {"index": page_index(), "came": True, "short": is_short}
    )
    next_page = named_struct({"index": page_index() + 1, "came": False, "short": False})
    page_flags = (
        page_counts.select(*keys, F.inline(F.array(current_page, next_page)))
        .groupBy(*keys, "index")
        .agg(F.bool_or("came").alias("came"), F.bool_or("short").alias("short"))
    )
    first_gap = F.min(F.when(~F.col("came"), F.col("index")))
    return page_flags.groupBy(*keys).agg(
        F.when(F.min("index") == 0, first_gap).otherwise(0).alias("first_absent"),
        F.min(F.when(F.col("short"), F.col("index"))).alias("first_short"),
    )


def get_load_progress(fetches: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Return each load's `pages_reached` from offset 0 and whether it ended with a short page."""
    boundaries = find_load_boundaries(page_counts, ["load_id"])
    pages_reached = F.coalesce(
        F.least("first_absent", F.col("first_short") + 1), F.lit(0)
    )
    is_finished = is_true(F.col("first_short") < F.col("first_absent"))
    loads = fetches.select("load_id").distinct().join(boundaries, "load_id", "left")
    return materialize(
        loads.select(
            "load_id",
            pages_reached.alias("pages_reached"),
            is_finished.alias("is_finished"),
        )
    )


def read_feed(
    fetches: DataFrame, feed: Feed, columns: Sequence[str], window: TripWindow
) -> FeedScan:
    """Read `columns` of the trips in `window`, even if the API ignored the projection or filter.

    Each load is read from offset 0 through its first short page, or up to its first missing page.
    Later pages are skipped. A first pass materializes only the row count of each page, and the
    records are then numbered and filtered during the scan.
    """
    columns = [name.lower() for name in columns]
    if unknown_columns := sorted(set(columns) - set(feed.required_fields)):
        raise ColumnMismatchError(
            f"the {feed.name} feed has no columns {unknown_columns}"
        )

    def project_fields(record: Column) -> Column:
        typed = typed_fields(record, feed, "double")
        return named_struct(
            {name: typed[name] for name in (*columns, feed.pickup, feed.dropoff)}
        )

    page_counts = materialize(pages(fetches, page_rows=record_count()))
    loads = get_load_progress(fetches, page_counts)
    reachable_pages = page_counts.join(loads, "load_id").filter(
        page_index() < F.col("pages_reached")
    )
    join_keys = ["fetch_id", *PAGE_KEY]
    skipped_fetches = KeyFilter(
        fetches.select(*join_keys).join(reachable_pages, join_keys, "anti"), join_keys
    )
    trips = F.posexplode(F.transform("records", project_fields))
    records = (
        decode(skipped_fetches.unlisted(fetches))
        .select("load_id", (page_index() + 1).alias("page_number"), trips)
        .select(
            "load_id", "page_number", (F.col("pos") + 1).alias("record_no"), "col.*"
        )
        .filter(window.holds(feed.pickup, feed.dropoff))
        .select("load_id", "page_number", "record_no", *columns)
    )
    next_page = (F.col("pages_reached") + 1).alias("next_page")
    unfinished_loads = loads.filter("NOT is_finished").select("load_id", next_page)
    if unfinished_count := unfinished_loads.count():
        log.warning(
            "%s feed: %d loads end without a short page", feed.name, unfinished_count
        )
    return FeedScan(records, unfinished_loads)
