"""Page completeness checks for extraction runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataQualityError
from meterlake.feeds import Feed
from meterlake.operators.conform import tag_source, union_all
from meterlake.operators.joins import join_null_safe
from meterlake.operators.running import running_sum
from meterlake.session import materialize
from meterlake.sources.paged_feed import find_load_boundaries
from meterlake.sources.pages import (
    PAGE_KEY,
    page_index,
    record_count,
    summarize_fetches,
)

_LOAD_KEYS = ["source", "load_id"]
_PAGES_PER_BLOCK = 65_536


def _requested_pages(fetches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count fetches and failures per requested offset, with `page_rows` if a fetch succeeded."""
    fetch_summaries = union_all(
        tag_source(summarize_fetches(df, page_rows=record_count()), feed)
        for feed, df in fetches.items()
    )
    requested = fetch_summaries.groupBy("source", *PAGE_KEY, "page_limit").agg(
        F.count("*").alias("fetches"),
        F.count_if(~F.col("usable")).alias("failed_fetches"),
        F.min_by("page_rows", F.when(F.col("usable"), F.col("fetch_id"))).alias(
            "page_rows"
        ),
    )
    # Both reports read these rows twice, so materialize to parse the response bodies only once.
    return materialize(requested)


def page_counts(fetches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each page's record count, with the running and overall totals of its load."""
    received = _requested_pages(fetches).filter(F.col("page_rows").isNotNull())
    page_number = (page_index() + 1).alias("page_number")
    counts = received.select(
        "source", *PAGE_KEY, page_number, F.col("page_rows").cast("long")
    )
    block = F.floor(F.col("page_number") / _PAGES_PER_BLOCK)
    totals = running_sum(
        counts, _LOAD_KEYS, order="page_number", value="page_rows", block=block
    )
    return totals.withColumnsRenamed({"running": "running_rows", "total": "load_rows"})


def check_completeness(
    fetches: Mapping[Feed, DataFrame], strict: bool = False
) -> DataFrame:
    """Report whether each load is complete and, if not, the offset to resume from.

    A load ends at its first short page, or at its highest requested offset if there is none. It is
    complete if it has a short page and every page before it. If `strict`, an incomplete load
    raises `DataQualityError`.
    """
    requested = _requested_pages(fetches)
    boundaries = materialize(
        find_load_boundaries(
            requested.filter(F.col("page_rows").isNotNull()), _LOAD_KEYS
        )
    )
    is_in_range = F.col("first_short").isNull() | (page_index() <= F.col("first_short"))
    loads = (
        join_null_safe(requested, boundaries, _LOAD_KEYS, "left")
        .groupBy(*_LOAD_KEYS, "page_limit", "first_short", "first_absent")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("failed_fetches").alias("failed_fetches"),
            F.count("page_rows").alias("pages"),
            F.count(F.when(is_in_range, F.col("page_rows"))).alias("pages_in_range"),
            F.max(page_index()).alias("last_requested"),
        )
    )
    missing_pages = (
        F.coalesce("first_short", "last_requested") + 1 - F.col("pages_in_range")
    )
    is_complete = F.col("first_short").isNotNull() & (missing_pages == 0)
    resume_offset = F.coalesce("first_absent", F.lit(0)) * F.col("page_limit")
    report = loads.select(
        *_LOAD_KEYS,
        "fetches",
        "failed_fetches",
        "pages",
        missing_pages.alias("missing_pages"),
        is_complete.alias("is_complete"),
        F.when(~is_complete, resume_offset).alias("resume_offset"),
    )
    if strict and (incomplete := report.filter("NOT is_complete").first()):
        raise DataQualityError(
            f"{incomplete.source} load {incomplete.load_id} must resume at {incomplete.resume_offset}"
        )
    return report
