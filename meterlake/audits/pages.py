"""Checks on API responses: malformed values, schema drift and unstable pagination."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataQualityError
from meterlake.feeds import Feed
from meterlake.functions.structs import named_struct
from meterlake.operators.conform import tag_source, union_all
from meterlake.session import cached, create_local_df, materialize
from meterlake.sources.lake import Field, Lake, Table
from meterlake.sources.pages import (
    PAGE_KEY,
    deduplicate_fetches,
    failure_details,
    malformed_values,
    pages,
    summarize_fetches,
    get_field_text,
)
from meterlake.tables import (
    BODY,
    FETCH_ID,
    HTTP_STATUS,
    LOAD_ID,
    PAGE_OFFSET,
    RECORD_NO,
    SOURCE,
)

MALFORMED_VALUES = Table(
    "quarantine",
    "malformed_api_values",
    "Values of the API's pages that are neither a number nor a time, with their places.",
    (
        SOURCE,
        FETCH_ID,
        RECORD_NO,
        Field("field", "STRING", "Column that the value was meant for."),
        Field("raw_value", "STRING", "The value as received."),
    ),
)

UNUSABLE_FETCHES = Table(
    "quarantine",
    "unusable_fetches",
    "Requests that were not answered with a whole array of records.",
    (SOURCE, FETCH_ID, LOAD_ID, PAGE_OFFSET, HTTP_STATUS, BODY),
)


def quarantine_malformed_values(
    lake: Lake, fetches: Mapping[Feed, DataFrame], strict: bool = False
) -> DataFrame:
    """Quarantine unusable fetches and malformed values, and return the malformed values.

    If `strict`, any malformed value raises `DataQualityError`. The quarantine tables are written
    first so they can be inspected.
    """
    fetch_summaries = union_all(
        tag_source(
            summarize_fetches(df, faults=malformed_values(feed), **failure_details()),
            feed,
        )
        for feed, df in fetches.items()
    )
    with cached(fetch_summaries):
        unusable = fetch_summaries.filter("NOT usable").select(
            *UNUSABLE_FETCHES.columns
        )
        lake.replace(UNUSABLE_FETCHES, unusable.hint("rebalance"))
        malformed = deduplicate_fetches(fetch_summaries, "source").select(
            "source", "fetch_id", F.inline("faults")
        )
        lake.replace(MALFORMED_VALUES, malformed)
    quarantined = lake.read(MALFORMED_VALUES)
    if strict and (count := quarantined.count()):
        raise DataQualityError(
            f"{count} malformed values; see {lake.name(MALFORMED_VALUES)}"
        )
    return quarantined


def detect_schema_drift(fetches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Per feed and key, count case variants, records with the key and pages without it."""
    all_keys = F.flatten(F.transform("records", F.map_keys))
    # Append a null sentinel key to each non-empty page, used to count the pages per feed.
    keys_with_sentinel = F.when(
        F.size("records") > 0, F.array_append(all_keys, F.lit(None).cast("string"))
    )
    keys_by_page = union_all(
        tag_source(pages(df, keys=keys_with_sentinel), feed)
        for feed, df in fetches.items()
    )
    variant_counts = (
        keys_by_page.select("source", *PAGE_KEY, F.explode("keys").alias("spelling"))
        .groupBy("source", *PAGE_KEY, "spelling")
        .count()
    )
    key_stats = materialize(
        variant_counts.groupBy("source", F.lower("spelling").alias("key_name")).agg(
            F.count_distinct("spelling").alias("spellings"),
            F.sum("count").alias("records_with"),
            F.count_distinct(*PAGE_KEY).alias("pages_with"),
        )
    )
    # Safe to broadcast: one row per feed.
    page_totals = key_stats.filter("key_name IS NULL").select(
        "source", F.col("pages_with").alias("pages")
    )
    required_keys = create_local_df(
        key_stats.sparkSession,
        [(feed.name, key, True) for feed in fetches for key in feed.required_fields],
        "source STRING, key_name STRING, is_requested BOOLEAN",
    )
    return (
        key_stats.filter("key_name IS NOT NULL")
        .join(required_keys, ["source", "key_name"], "full")
        .join(F.broadcast(page_totals), "source", "left")
        .fillna(0)
        .fillna(False)
        .withColumn("pages_without", F.col("pages") - F.col("pages_with"))
        .select(
            "source",
            "key_name",
            "is_requested",
            "spellings",
            "records_with",
            "pages_without",
        )
    )


def find_boundary_ties(fetches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find page boundaries with tied pickup times, where the API may duplicate or skip trips.

    Records tied with a page's first record are assigned to the preceding boundary, and those tied
    with its last record to the following one. Duplicates are then counted by aggregation rather
    than a pairwise join.
    """

    def get_tied_records(feed: Feed, df: DataFrame) -> DataFrame:
        page_ties = pages(
            df, head=_records_tied_with(feed, 1), tail=_records_tied_with(feed, -1)
        )
        offset = F.col("page_offset")
        boundaries = F.array(
            named_struct({"boundary": offset, "is_after": True, "tied": F.col("head")}),
            named_struct(
                {
                    "boundary": offset + F.col("page_limit"),
                    "is_after": False,
                    "tied": F.col("tail"),
                }
            ),
        )
        return page_ties.select("load_id", F.inline(boundaries)).select(
            "load_id",
            F.col("boundary").alias("page_offset"),
            "is_after",
            F.inline("tied"),
        )

    boundary_keys = ["source", *PAGE_KEY, "pickup_text"]
    duplicate_count = F.when(F.col("before") > 0, F.col("after")).otherwise(0)
    return (
        union_all(
            tag_source(get_tied_records(feed, df), feed) for feed, df in fetches.items()
        )
        .groupBy(*boundary_keys, "fields")
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
        .groupBy(*boundary_keys)
        .agg(
            F.sum("before").alias("tied_before"),
            F.sum("after").alias("tied_after"),
            F.sum(duplicate_count).alias("repeated_records"),
        )
        .filter("tied_before > 0 AND tied_after > 0")
    )


def _records_tied_with(feed: Feed, position: int) -> Column:
    """Build a page summary of records with the same non-null pickup as the one at `position`."""
    pickup = get_field_text(F.try_element_at("records", F.lit(position)), feed.pickup)

    def extract_raw_fields(record: Column) -> Column:
        fields = F.array(*(get_field_text(record, key) for key in feed.required_fields))
        return named_struct(
            {"pickup_text": get_field_text(record, feed.pickup), "fields": fields}
        )

    return F.transform(
        F.filter("records", lambda r: get_field_text(r, feed.pickup) == pickup),
        extract_raw_fields,
    )
