"""Validation of the CSV exports and reconciliation against the API."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import PICKUP, TRIP_COLUMNS, Feed, TripWindow
from meterlake.functions.clock import date_of
from meterlake.functions.parsing import empty_to_null, is_malformed
from meterlake.operators.aggregates import compare_row_counts
from meterlake.operators.conform import conform_names, tag_source, union_all
from meterlake.sources.exports import normalize, parsed_fields
from meterlake.sources.lake import Field, Lake, Table, require_columns
from meterlake.sources.pages import (
    explode_trips_in_window,
    typed_trips,
    summarize_large_pages,
)
from meterlake.tables import AUDIT_FIELDS

MALFORMED_EXPORT_ROWS = Table(
    "quarantine",
    "malformed_export_rows",
    "Rows of the CSV exports with a value that is neither a number nor a time, text unchanged.",
    (
        *(replace(column, type="STRING") for column in AUDIT_FIELDS),
        Field(
            "other_fields",
            "MAP<STRING, STRING>",
            "The rest of the row, by column name.",
        ),
        Field(
            "malformed_fields",
            "ARRAY<STRING>",
            "Columns whose value could not be typed.",
        ),
    ),
)


def find_malformed_rows(export: DataFrame, feed: Feed) -> DataFrame:
    """Return the export rows that contain a malformed value, in the quarantine table's schema."""
    require_columns(export, feed.required_fields, f"{feed.name} export")
    extra_cols = [
        name for name in export.columns if name.lower() not in feed.required_fields
    ]
    other_fields = F.create_map(
        *(expr for c in extra_cols for expr in (F.lit(c), F.col(f"`{c}`")))
    )
    malformed_flags = {
        name: is_malformed(empty_to_null(F.col(name)), parsed)
        for name, parsed in parsed_fields().items()
    }
    malformed_names = F.concat_ws(
        ",", *(F.when(flag, name) for name, flag in malformed_flags.items())
    )
    return (
        tag_source(conform_names(export, feed), feed)
        .filter(malformed_names != "")
        .select(
            "source",
            *TRIP_COLUMNS,
            other_fields.cast("map<string,string>").alias("other_fields"),
            F.split(malformed_names, ",").alias("malformed_fields"),
        )
    )


def validate(lake: Lake, exports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Quarantine the malformed rows, and count missing, valid and malformed values per field.

    `example` is a field's most frequent malformed value. Values are parsed only once, when the
    quarantine table is written; the malformed counts are then computed from that table.
    """
    fields = list(parsed_fields())
    malformed_rows = union_all(
        find_malformed_rows(export, feed) for feed, export in exports.items()
    )
    lake.replace(MALFORMED_EXPORT_ROWS, malformed_rows.hint("rebalance"))

    count_exprs = [F.count_if(F.col(name) != "").alias(name) for name in fields]
    non_empty_counts = union_all(
        tag_source(
            conform_names(export, feed).agg(F.count("*").alias("rows"), *count_exprs),
            feed,
        )
        for feed, export in exports.items()
    ).unpivot(["source", "rows"], fields, "field", "filled")
    value_counts = (
        lake.read(MALFORMED_EXPORT_ROWS)
        .unpivot(["source", "malformed_fields"], fields, "field", "text")
        .filter(F.array_contains("malformed_fields", F.col("field")))
        .groupBy("source", "field", "text")
        .count()
    )
    malformed_counts = value_counts.groupBy("source", "field").agg(
        F.sum("count").alias("malformed_values"),
        F.min_by("text", F.struct(-F.col("count"), "text")).alias("example"),
    )
    return (
        non_empty_counts.join(malformed_counts, ["source", "field"], "left")
        .fillna(0)
        .select(
            "source",
            "field",
            (F.col("rows") - F.col("filled")).alias("missing_values"),
            (F.col("filled") - F.col("malformed_values")).alias("valid_values"),
            "malformed_values",
            "example",
        )
    )


def reconcile_with_api(
    fetches: DataFrame, export: DataFrame, feed: Feed, window: TripWindow
) -> DataFrame:
    """Count matched, API-only and export-only trips per pickup date."""
    api_trips = explode_trips_in_window(
        summarize_large_pages(fetches, trips=typed_trips(feed, "double")), feed, window
    )
    api_trips = api_trips.withColumn("vendor_id", empty_to_null(F.col("vendor_id")))
    export_trips = normalize(export, feed, whole_counts=False)
    datasets = {
        "api": conform_names(api_trips, feed),
        "export": conform_names(export_trips, feed).filter(window.holds()),
    }
    return (
        compare_row_counts(datasets, TRIP_COLUMNS)
        .groupBy(date_of(PICKUP).alias("trip_date"))
        .agg(
            F.sum("api").alias("api_trips"),
            F.sum("export").alias("export_trips"),
            F.sum(F.least("api", "export")).alias("matched"),
        )
        .withColumn("only_api", F.col("api_trips") - F.col("matched"))
        .withColumn("only_export", F.col("export_trips") - F.col("matched"))
    )
