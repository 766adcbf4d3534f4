"""Parse a log of API requests into deduplicated pages and typed trips.

A *fetch* is one request and its response. It is *usable* if the status is 200 and the entire body
is a JSON array of objects. A *page* is the earliest usable fetch for a load and offset, so retries
and repeated downloads never duplicate a record.

Bodies are decoded once, in the task that scans them. Callers pass summary expressions over a page's
records. Small summaries are always shuffled for deduplication; large ones are shuffled only for
pages with more than one successful response.
"""

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, PICKUP, Feed, TripWindow
from meterlake.functions.parsing import is_malformed, page_number, page_time
from meterlake.functions.structs import named_struct
from meterlake.operators.joins import KeyFilter

FETCH_SCHEMA = (
    "fetch_id BIGINT, load_id BIGINT, page_offset BIGINT, page_limit INT, "
    "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
PAGE_KEY = ("load_id", "page_offset")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(16)


def decode(fetches: DataFrame) -> DataFrame:
    """Parse each body into `records`, an array of string maps that is null for unusable fetches."""
    # from_json ignores anything after the first value, so wrap the body in an outer array and
    # append a random sentinel. If the sentinel is parsed, the entire body was consumed.
    suffix = F.lit(f',[{{"end": "{_END_SENTINEL}"}}]]')
    wrapped = F.when(F.col("http_status") == 200, F.concat(F.lit("["), "body", suffix))
    parsed = F.from_json(
        wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    records = F.get("parsed", 0)
    is_fully_parsed = F.get(F.get("parsed", 1), 0)["end"] == _END_SENTINEL
    is_usable = is_fully_parsed & F.forall(records, lambda record: record.isNotNull())
    return (
        fetches.withColumn("parsed", parsed)
        .withColumn("records", F.when(is_usable, records))
        .drop("parsed")
    )


def summarize_fetches(fetches: DataFrame, **summaries: Column) -> DataFrame:
    """Return one row per fetch with its page key, `usable` flag and `summaries` of `records`."""
    return decode(fetches).select(
        "fetch_id",
        *PAGE_KEY,
        "page_limit",
        F.col("records").isNotNull().alias("usable"),
        *(summary.alias(name) for name, summary in summaries.items()),
    )


def deduplicate_fetches(fetch_summaries: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first usable fetch per load and offset, or the first failure if none is usable.

    `extra_keys` names the columns that identify each log if `fetch_summaries` contains several.
    """
    attempt_window = Window.partitionBy(*extra_keys, *PAGE_KEY).orderBy(
        F.desc("usable"), "fetch_id"
    )
    # Spark applies the row_number limit in each scan task before the shuffle, so a frequently
    # requested page does not skew one reducer.
    ranked = fetch_summaries.withColumn("attempt", F.row_number().over(attempt_window))
    return ranked.filter(F.col("attempt") == 1).drop("attempt")


def pages(fetches: DataFrame, **summaries: Column) -> DataFrame:
    """Return one row per page with small `summaries` of its `records`, such as counts."""
    return (
        deduplicate_fetches(summarize_fetches(fetches, **summaries))
        .filter("usable")
        .drop("usable")
    )


def find_irregular_offsets(fetches: DataFrame) -> KeyFilter:
    """Find offsets that do not have exactly one HTTP 200 response, without reading any bodies."""
    success_count = F.count_if(F.col("http_status") == 200).alias("answers")
    return KeyFilter(
        fetches.groupBy(*PAGE_KEY).agg(success_count).filter("answers != 1"), PAGE_KEY
    )


def deduplicate_successful_fetches(
    fetches: DataFrame, irregular_offsets: KeyFilter, **summaries: Column
) -> DataFrame:
    """Deduplicate HTTP 200 fetches like `deduplicate_fetches`, optimized for large `summaries`.

    Only `irregular_offsets` are shuffled. All other rows stay in the task that scanned them.
    """
    successful = fetches.filter(F.col("http_status") == 200)
    unique = summarize_fetches(irregular_offsets.unlisted(successful), **summaries)
    duplicates = summarize_fetches(irregular_offsets.listed(successful), **summaries)
    # The generator blocks predicate pushdown. With a plain projection, filters would decode again.
    return unique.select(F.inline(F.array(F.struct("*")))).unionByName(
        deduplicate_fetches(duplicates)
    )


def summarize_large_pages(fetches: DataFrame, **summaries: Column) -> DataFrame:
    """Return one row per page, for `summaries` that are about as large as its `records`."""
    deduplicated = deduplicate_successful_fetches(
        fetches, find_irregular_offsets(fetches), **summaries
    )
    return deduplicated.filter("usable").drop("usable")


def page_index() -> Column:
    """Return the zero-based index of a page within its load."""
    return F.expr("page_offset div page_limit")


def record_count() -> Column:
    """Return a summary column with a page's record count, or null for an unusable fetch."""
    return F.array_size("records")


def failure_details() -> dict[str, Column]:
    """Return summary columns with the status of every fetch and the body of unusable ones."""
    body = F.when(F.col("records").isNull(), F.col("body"))
    return {"http_status": F.col("http_status"), "body": body}


def get_field_text(record: Column, key: str) -> Column:
    """Look up a record's field case-insensitively. `key` must be lowercase."""
    matches = F.map_filter(record, lambda name, _: F.lower(name) == key)
    return F.coalesce(record[key], F.get(F.map_values(matches), 0))


def typed_fields(record: Column, feed: Feed, number_type: str) -> dict[str, Column]:
    """Parse a record's required fields, keyed by API name. Missing or malformed values are null."""
    return {
        "vendorid": get_field_text(record, "vendorid"),
        feed.pickup: page_time(get_field_text(record, feed.pickup)),
        feed.dropoff: page_time(get_field_text(record, feed.dropoff)),
        "total_amount": page_number(
            get_field_text(record, "total_amount"), number_type
        ),
        "passenger_count": page_number(
            get_field_text(record, "passenger_count"), number_type
        ),
    }


def raw_fields_struct(record: Column, feed: Feed) -> Column:
    """Return a record's required fields as a struct of raw strings."""
    return named_struct(
        {key: get_field_text(record, key) for key in feed.required_fields}
    )


def raw_records(feed: Feed) -> Column:
    """Return a summary column with an array of each record's required fields as raw strings."""
    return F.transform("records", lambda record: raw_fields_struct(record, feed))


def typed_trips(feed: Feed, number_type: str = "float") -> Column:
    """Return a summary column with a page's records as an array of typed trips."""
    return F.transform(
        "records", lambda r: named_struct(typed_fields(r, feed, number_type))
    )


def malformed_values(feed: Feed) -> Column:
    """Return a summary column listing (record_no, field, raw_value) for each unparsable value."""
    field_to_key = {
        PICKUP: feed.pickup,
        DROPOFF: feed.dropoff,
        "total_amount": "total_amount",
        "passenger_count": "passenger_count",
    }

    def find_parse_errors(record: Column, index: Column) -> Column:
        typed = typed_fields(record, feed, "double")
        errors = []
        for field, key in field_to_key.items():
            text = get_field_text(record, key)
            error = named_struct(
                {"record_no": index + 1, "field": F.lit(field), "raw_value": text}
            )
            errors.append(F.when(is_malformed(text, typed[key]), error))
        return F.array(*errors)

    return F.array_compact(F.flatten(F.transform("records", find_parse_errors)))


def explode_trips_in_window(
    trip_pages: DataFrame, feed: Feed, window: TripWindow
) -> DataFrame:
    """Explode the `trips` in `window` into core columns, preceded by page key and record number."""
    return (
        trip_pages.select(*PAGE_KEY, F.posexplode("trips").alias("index", "trip"))
        .select(*PAGE_KEY, (F.col("index") + 1).alias("record_no"), "trip.*")
        .withColumnRenamed("vendorid", "vendor_id")
        .filter(window.holds(feed.pickup, feed.dropoff))
    )
