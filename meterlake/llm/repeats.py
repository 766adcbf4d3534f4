"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

The suffix array is sparse and partitioned. Suffixes can share a long prefix only if they share an
anchor (see `anchors`), so the steps are:

1. Scan all texts for segment metadata, without the bytes, and count the anchors.
2. Fetch bytes only for segments whose anchor occurs more than once.
3. Split skewed anchor groups until every group is small, without losing matches between windows.
4. Sort each group's suffixes by hash comparison (see `suffix_sort`) and report the matches between
   adjacent suffixes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.anchors import Segmenter
from meterlake.llm.rows import (
    div,
    shuffle_hash_join,
    join_skewed_summary,
    let,
    unpack_rows,
    row_key,
    text_or_empty,
    pack_row,
)
from meterlake.llm.suffix_sort import find_repeats_around_anchors
from meterlake.session import materialize

_BANDS = 7
_SORT_ROWS = 2048
# With this many copies per salt bucket on average, the chance of a singleton is below 1e-25.
_MIN_SLICE_SIZE = 64
_SEGMENT_COLUMNS = ("group", "row_key", "start", "lead", "bytes")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    max_group: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all substrings of at least `min_bytes` that occur more than once in the corpus.

    Adds `removed_spans`, the maximal duplicated ranges as (start, end) UTF-8 byte offsets into
    `text`, and `kept_bytes`, the remaining bytes. Every occurrence is removed, including those that
    overlap or are in the same text, and a span may end mid-character. Matches never cross text
    boundaries. `max_group` limits how many segments are sorted together and does not affect the
    result.

    Null texts are treated as empty, and texts are never truncated. Keys may be null or non-unique,
    and duplicate rows count as separate occurrences. Input columns with either of the two new names
    are replaced; all others pass through.
    """
    if min_bytes < 2 or max_group < 2 * _MIN_SLICE_SIZE:
        raise ValueError(
            f"min_bytes must be at least 2, and max_group {2 * _MIN_SLICE_SIZE}"
        )
    texts = docs.select(
        row_key(key, text), text_or_empty(text).cast("binary").alias("bytes")
    )
    segments = materialize(
        texts.mapInArrow(
            partial(_list_segments, window=min_bytes),
            "row_key BINARY, start INT, length INT, lead INT, group LONG, is_echo BOOLEAN",
        )
    )
    candidates = materialize(
        _fetch_bytes(_drop_singleton_groups(segments.filter("NOT is_echo")), texts)
    )
    matches = (
        _split_crowds(candidates, min_bytes, max_group)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_find_matches, window=min_bytes),
            "row_key BINARY, start INT, end INT",
        )
    )
    known_duplicates = segments.filter("is_echo").select(
        "row_key", "start", F.col("start") + F.col("length")
    )
    spans = materialize(_merge_spans(matches.union(known_duplicates)))

    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    text_bytes = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    remaining_bytes = let(text_bytes, lambda data: _remove_spans(data, F.col("spans")))
    new_columns = {
        "removed_spans": F.coalesce("spans", empty_spans),
        "kept_bytes": F.when(F.col("spans").isNull(), text_bytes).otherwise(
            remaining_bytes
        ),
    }
    packed_docs = docs.select(pack_row(), row_key(key, text))
    return unpack_rows(
        shuffle_hash_join(packed_docs, spans, "row_key", "left"),
        docs.columns,
        new_columns,
    )


def _list_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    segmenter = Segmenter(window)
    for batch in batches:
        for segments in segmenter.segments(*arrays.flatten(batch["bytes"])):
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(segments.text),
                    "start": pa.array(segments.start, pa.int32()),
                    "length": pa.array(segments.length, pa.int32()),
                    "lead": pa.array(segments.lead, pa.int32()),
                    "group": segments.anchor,
                    "is_echo": segments.is_echo,
                }
            )


def _drop_singleton_groups(segments: DataFrame) -> DataFrame:
    """Drop groups that have only one segment, and add the group size as `members`."""
    group_sizes = segments.groupBy("group").agg(F.count("*").alias("members"))
    return join_skewed_summary(segments, group_sizes.filter("members > 1"), "group")


def _fetch_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segment_set = F.collect_set(
        F.struct("group", "members", "start", "length", "lead")
    ).alias("wanted")

    def with_bytes(segment: Column) -> Column:
        segment_bytes = F.substr("bytes", segment["start"] + 1, segment["length"])
        return segment.withField("bytes", segment_bytes).dropFields("length")

    segments_by_text = materialize(segments.groupBy("row_key").agg(segment_set))
    return shuffle_hash_join(texts, segments_by_text, "row_key").select(
        "row_key", F.inline(F.transform("wanted", with_bytes))
    )


def _split_crowds(segments: DataFrame, window: int, max_group: int) -> DataFrame:
    """Split skewed groups of `segments` so that none is much larger than `max_group`.

    A duplicate segment only needs to match another copy, so copies are spread across salt buckets
    and one representative is retained for comparison with the other distinct segments. If a group
    is still too large, its windows are regrouped by longer anchors. Eventually the anchor covers
    the whole window, so all segments in a group are identical.
    """
    result_dfs, band_width = [], window
    while True:
        result_dfs.append(
            segments.filter(F.col("members") <= max_group).select(*_SEGMENT_COLUMNS)
        )
        skewed_df = segments.filter(F.col("members") > max_group)
        if skewed_df.isEmpty():
            break
        position = F.struct("row_key", "start")
        skewed_df = skewed_df.select(
            *_SEGMENT_COLUMNS, F.unhex(F.sha2("bytes", 256)).alias("content")
        )
        content_summary = materialize(
            skewed_df.groupBy("group", "content", "lead").agg(
                F.count("*").alias("copies"),
                F.min(F.struct(position.alias("at"), "bytes")).alias("one"),
            )
        )
        duplicate_counts = content_summary.filter("copies > 1").drop("one")
        salt = F.pmod(F.xxhash64(position), F.ceil(F.col("copies") / max_group))
        result_dfs.append(
            skewed_df.join(duplicate_counts, ["group", "content", "lead"])
            .withColumn("group", F.xxhash64("group", "content", "lead", salt))
            .select(*_SEGMENT_COLUMNS)
        )
        if band_width == 1:
            break
        band_width = -(-band_width // _BANDS)
        distinct_segments = content_summary.select(
            "group", "one.at.*", "lead", "one.bytes"
        )
        segments = materialize(
            _drop_singleton_groups(
                _split_into_bands(distinct_segments, window, band_width)
            )
        )
    return reduce(DataFrame.union, result_dfs)


def _split_into_bands(segments: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split segments by the anchor's offset within each window, in bands of `band_width` offsets.

    All windows in a band share window - band_width + 1 bytes, which become their new anchor.
    """
    min_lead = F.col("lead") - (F.length("bytes") - window)
    band_start = (F.col("band") * band_width).cast("int")
    band_end = F.least(band_start + band_width - 1, F.lit(window - 1))
    max_offset = F.least("lead", band_end)
    min_offset = F.greatest(min_lead, band_start)
    anchor = F.substr(
        "bytes", F.col("lead") - band_start + 1, window - band_end + band_start
    )
    bands = F.sequence(div(min_lead, band_width), div(F.col("lead"), band_width))
    return segments.withColumn("band", F.explode(bands)).select(
        F.xxhash64("group", "band", anchor).alias("group"),
        "row_key",
        (F.col("start") + F.col("lead") - max_offset).alias("start"),
        max_offset.alias("lead"),
        F.substr(
            "bytes", F.col("lead") - max_offset + 1, max_offset - min_offset + window
        ).alias("bytes"),
    )


def _find_matches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_group(batches, "group", _SORT_ROWS):
        group_bounds = arrays.run_bounds(table["group"].to_numpy())
        data, bounds = arrays.flatten(table["bytes"])
        rows, starts, ends = find_repeats_around_anchors(
            data, bounds, table["lead"].to_numpy(), group_bounds, window
        )
        segment_offsets = table["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "row_key": table["row_key"].combine_chunks().take(rows),
                "start": pa.array(segment_offsets + starts, pa.int32()),
                "end": pa.array(segment_offsets + ends, pa.int32()),
            }
        )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted `spans` array per `row_key`."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        matches.distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens").over(cumulative_window))
        .groupBy("row_key", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` without the byte ranges in `spans`, which must be sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "").cast("binary")
