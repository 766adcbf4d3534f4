"""Read the publisher's CSV exports as strings and parse them into typed columns."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.feeds import DROPOFF, FEEDS, PICKUP, Feed
from meterlake.functions.parsing import (
    empty_to_null,
    export_count,
    export_number,
    export_time,
    fail_if_malformed,
)
from meterlake.functions.structs import named_struct
from meterlake.operators.conform import conform_and_union_feeds
from meterlake.session import materialize, scan_with_settings
from meterlake.sources.lake import require_columns

LANDED_FIELDS = ("vendorid", PICKUP, DROPOFF, "passenger_count", "total_amount")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FEED_PREFIX_PATTERN = f"^({'|'.join(feed.prefix for feed in FEEDS)})_"
# Matches a field and its trailing comma. Commas inside double quotes are part of the field.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files that share a header, with every column as a string.

    A mismatched header fails the scan instead of loading values into the wrong columns. Use
    `read_mixed_files` for files with different headers.
    """
    return spark.read.csv(paths, header=True, escape='"', enforceSchema=False)


def parse_csv_texts(files: DataFrame, text_column: str = "csv_text") -> DataFrame:
    """Extract the required fields from CSV files stored in a column, using each file's header.

    Returns one row per data line. The other columns of `files` are passed through.
    """
    passthrough_cols = [name for name in files.columns if name != text_column]
    text = F.col(text_column)
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    lines = (
        files.select(
            *passthrough_cols, F.array_remove(F.split(text, "\n"), "").alias("lines")
        )
        .withColumn("positions", _field_positions(F.get("lines", 0)))
        .select(
            *passthrough_cols,
            "positions",
            F.posexplode_outer("lines").alias("line_no", "line"),
        )
        .filter(F.col("line_no") > 0)
    )
    return _extract_landed_fields(lines, passthrough_cols)


def read_mixed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the required fields from CSV files with different headers, adding `file_name`.

    Files are read line by line and split across tasks, so they can be any size. The first
    non-empty line of a file is its header; later lines with the same text are treated as data.
    """

    def read_lines_with_ids(session: SparkSession) -> DataFrame:
        split_end = F.col("_metadata.file_block_start") + F.col(
            "_metadata.file_block_length"
        )
        return session.read.text(paths).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            (split_end < F.col("_metadata.file_size")).alias("fills_task"),
            F.monotonically_increasing_id().alias("line_id"),
            F.ltrim(F.col("value"), F.lit(_BYTE_ORDER_MARK)).alias("line"),
        )

    # Pin the input splits so that line IDs are stable between the header pass and the data pass.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    lines = scan_with_settings(spark, split_settings, read_lines_with_ids).filter(
        F.col("line") != ""
    )
    first_line = F.min(F.struct("split_start", "line_id", "line"))
    headers = materialize(
        lines.mapInArrow(_first_lines_per_split, lines.schema)
        .groupBy("file_name")
        .agg(first_line["line_id"], _field_positions(first_line["line"]))
        .toDF("file_name", "header_id", "positions")
    )
    return _extract_landed_fields(
        lines.join(headers, "file_name").filter("line_id != header_id"), ["file_name"]
    )


def _first_lines_per_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's first line per batch, stopping early if a split fills the partition."""
    for batch in batches:
        splits = pa.table(batch).group_by(
            ["file_name", "split_start"], use_threads=False
        )
        first_line_ids = splits.aggregate([("line_id", "min")])["line_id_min"]
        yield batch.filter(pc.is_in(batch["line_id"], first_line_ids))
        if pc.any(batch["fills_task"]).as_py():
            return


def _split_fields(line: Column) -> Column:
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _field_positions(header: Column) -> Column:
    """Return a struct of each landed field's 1-based position in `header` (null if missing)."""
    names = F.transform(
        _split_fields(header),
        lambda name: F.regexp_replace(
            F.lower(_unquote(name)), _FEED_PREFIX_PATTERN, ""
        ),
    )
    positions = {
        name: F.array_position(names, name).cast("int") for name in LANDED_FIELDS
    }
    return named_struct(
        {name: F.nullifzero(position) for name, position in positions.items()}
    )


def _extract_landed_fields(
    lines: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    raw_fields_df = lines.withColumn("fields", _split_fields(F.col("line"))).select(
        *passthrough_cols,
        *(
            F.try_element_at("fields", f"positions.{name}").alias(name)
            for name in LANDED_FIELDS
        ),
    )
    field_exprs = {name: empty_to_null(_unquote(F.col(name))) for name in LANDED_FIELDS}
    # The generator blocks predicate pushdown. With a plain projection, Catalyst would duplicate
    # the line-splitting expression for every field reference in a downstream filter.
    return raw_fields_df.select(
        *passthrough_cols, F.inline(F.array(named_struct(field_exprs)))
    )


def prefilter_by_month(export: DataFrame, feed: Feed, month: int) -> DataFrame:
    """Filter on the month prefix of the raw pickup string to avoid parsing other months."""
    return export.filter(F.ltrim(feed.pickup).startswith(f"{month:02d}/"))


def parsed_fields(
    feed: Feed | None = None, amount_type: str = "double", whole_counts: bool = True
) -> dict[str, Column]:
    """Return the parsing expression for each non-string export column, keyed by column name."""
    timestamp_cols = (feed.pickup, feed.dropoff) if feed else (PICKUP, DROPOFF)
    parse_count = export_count if whole_counts else export_number
    return {
        **{name: export_time(F.col(name)) for name in timestamp_cols},
        "total_amount": export_number(F.col("total_amount"), amount_type),
        "passenger_count": parse_count(F.col("passenger_count")),
    }


def normalize(
    export: DataFrame,
    feed: Feed | None = None,
    *,
    strict: bool = False,
    amount_type: str = "double",
    whole_counts: bool = True,
) -> DataFrame:
    """Parse an all-string export into typed columns without dropping rows.

    Columns that no job uses remain strings. `feed` supplies the timestamp column names; without
    it they are assumed to be unprefixed. A malformed value becomes null or, if `strict`, fails
    the query that reads it.
    """
    parsed = parsed_fields(feed, amount_type, whole_counts)
    require_columns(export, ["vendorid", *parsed], "export")

    def normalize_column(column: str) -> Column:
        name = column.lower()
        text = empty_to_null(export[f"`{column}`"])
        if name not in parsed:
            return text.alias("vendor_id" if name == "vendorid" else name)
        return (
            fail_if_malformed(text, parsed[name], name) if strict else parsed[name]
        ).alias(name)

    return export.select(*map(normalize_column, export.columns))


def fleet_trips(
    exports: Mapping[Feed, DataFrame],
    *,
    strict: bool = False,
    amount_type: str = "double",
) -> DataFrame:
    """Normalize and union the feeds' exports into one uncleansed DataFrame tagged by `source`."""
    return conform_and_union_feeds(
        {
            feed: normalize(export, feed, strict=strict, amount_type=amount_type)
            for feed, export in exports.items()
        }
    )
