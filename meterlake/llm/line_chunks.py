"""Deduplicate repeated line sequences across a corpus using native Spark expressions.

Texts are split by content-defined chunking: a rolling hash is computed over the line hashes, and a
boundary is placed after each line where it has a local minimum. Boundaries depend only on nearby
lines, so a passage is chunked the same way wherever it appears. In a run of identical lines the
hashes tie and have no minimum, so the run is split at both ends and at fixed steps from its start.

A short passage may not contain a full chunk, and a long one rarely ends on a boundary. The shortest
removable passage starting at each line is therefore compared too, regardless of chunk boundaries.

Both span types are counted by hash, and only spans with a duplicate hash are compared byte for
byte. All counts are partially aggregated before the shuffle, and Spark splits joins that are skewed
by frequent spans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.rows import (
    WORD_PATTERN,
    shuffle_hash_join,
    let,
    quoted_col,
    unpack_rows,
    row_key,
    pack_row,
)
from meterlake.session import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking by a rolling hash of `window` lines, split at its minima within `radius` lines.

    Chunks average 2 * radius + 1 lines, and have more than `radius` unless the text is shorter. A
    span is removable only if at least `min_lines` of its lines contain a word. A run of identical
    lines is split into the shortest chunks that meet both bounds, with the remainder in the last.
    """

    window: int = 2
    radius: int = 1
    min_lines: int = 2

    def __post_init__(self) -> None:
        if min(self.window, self.radius, self.min_lines) < 1 or self.window > 64:
            raise ValueError("window (up to 64), radius and min_lines must be positive")

    def chunks(self, text: Column) -> Column:
        """Split a text into an array of chunks, each an array of lines. Null input returns null."""

        def split_at_boundaries(lines: Column, boundaries: Column) -> Column:
            starts = F.concat(
                F.array(F.lit(0)), F.transform(boundaries, lambda last: last + 1)
            )
            ends = F.concat(boundaries, F.array(F.size(lines) - 1))
            return F.zip_with(
                starts,
                ends,
                lambda a, b: F.transform(F.sequence(a, b), lambda i: lines[i]),
            )

        def chunk_lines(lines: Column) -> Column:
            rolling_hashes = let(
                F.transform(lines, lambda line: F.xxhash64(line)), self._rolling
            )
            boundaries = let(
                self._runs(lines), lambda runs: self._cuts(lines, rolling_hashes, runs)
            )
            return let(
                boundaries, lambda boundaries: split_at_boundaries(lines, boundaries)
            )

        return F.when(text.isNotNull(), let(F.split(text, "\n"), chunk_lines))

    def spans(self, chunks: Column) -> Column:
        """Return the distinct removable spans: chunks, and passages of `min_lines` lines.

        Lines without words do not count toward `min_lines`, but are part of any enclosing passage.
        """

        def get_chunk_spans(chunk_indices: Column) -> Column:
            def to_span(bounds: Column, chunk: Column) -> Column:
                n_word_lines = F.size(
                    F.filter(chunk, lambda line: line.rlike(WORD_PATTERN))
                )
                return F.when(
                    n_word_lines >= self.min_lines,
                    _pack_span(bounds["first"], bounds["last"]),
                )

            return F.zip_with(_find_equal_runs(chunk_indices), chunks, to_span)

        def get_passage_spans(word_line_indices: Column) -> Column:
            offset = self.min_lines - 1
            return F.transform(
                word_line_indices,
                lambda first, i: _pack_span(
                    first, F.get(word_line_indices, i + offset)
                ),
            )

        word_line_indices = F.transform(
            F.flatten(chunks), lambda line, i: F.when(line.rlike(WORD_PATTERN), i)
        )
        span_arrays = let(_line_chunk_indices(chunks), get_chunk_spans), let(
            F.array_compact(word_line_indices), get_passage_spans
        )
        return F.array_compact(F.array_union(*span_arrays))

    def _rolling(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of the window ending at each line."""

        def rotate_left(value: Column, bits: int) -> Column:
            rotated = F.shiftleft(value, bits).bitwiseOR(
                F.shiftrightunsigned(value, 64 - bits)
            )
            return F.coalesce(rotated, F.lit(0))

        def hash_window(line_hash: Column, i: Column) -> Column:
            preceding = (
                rotate_left(F.get(hashes, i - lag), lag)
                for lag in range(1, self.window)
            )
            return reduce(lambda a, b: a.bitwiseXOR(b), preceding, line_hash)

        return F.transform(hashes, hash_window)

    @property
    def _run_step(self) -> int:
        return max(self.min_lines, self.radius + 1)

    def _runs(self, lines: Column) -> Column:
        """Find (`first`, `last`) runs of equal lines long enough to tie hashes and fill a chunk."""
        min_length = max(self._run_step, self.window + 1)
        return F.filter(
            _find_equal_runs(lines),
            lambda run: run["last"] - run["first"] + 1 >= min_length,
        )

    def _cuts(self, lines: Column, rolling_hashes: Column, runs: Column) -> Column:
        """Return the line indices to split after. Run boundaries override nearby hash minima."""

        def get_run_boundaries(run: Column) -> Column:
            evenly_spaced = F.sequence(
                run["first"] - 1, run["last"] - self._run_step, F.lit(self._run_step)
            )
            return F.concat(evenly_spaced, F.array(run["last"]))

        def get_excluded_range(run: Column) -> Column:
            return F.sequence(run["first"] - 1 - self.radius, run["last"] + self.radius)

        def enforce_min_spacing(boundaries: Column) -> Column:
            def has_min_spacing(boundary: Column, i: Column) -> Column:
                previous = F.coalesce(F.get(boundaries, i - 1), F.lit(-1))
                return (boundary - previous > self.radius) & (
                    boundary < F.size(lines) - self.radius - 1
                )

            return F.filter(boundaries, has_min_spacing)

        minima = F.array_except(
            let(rolling_hashes, self._minima),
            F.flatten(F.transform(runs, get_excluded_range)),
        )
        return let(
            F.sort_array(
                F.array_union(minima, F.flatten(F.transform(runs, get_run_boundaries)))
            ),
            enforce_min_spacing,
        )

    def _minima(self, rolling_hashes: Column) -> Column:
        """Return the indices of lines whose hash is a strict minimum within `radius`."""

        def is_local_minimum(i: Column) -> Column:
            offsets = (
                offset for offset in range(-self.radius, self.radius + 1) if offset
            )
            conditions = (
                rolling_hashes[i] < F.get(rolling_hashes, i + offset)
                for offset in offsets
            )
            return reduce(lambda a, b: a & b, conditions)

        return F.filter(
            F.sequence(F.lit(0), F.size(rolling_hashes) - 1), is_local_minimum
        )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each chunk and passage from `text`, keeping all rows.

    Occurrences are ordered by `key` (nulls last), then by position in the text. One that overlaps
    the first is not a duplicate. Different texts with the same key are ordered by hash. Rows with
    the same key and text count as one document and get the same result.

    Adds `removed_chunks` (zero-based indices of fully removed chunks) and `n_removed_lines`,
    replacing any columns with those names. Null and empty texts are unchanged, a text with all its
    chunks removed becomes empty, and long texts are never truncated.
    """
    rows = docs.select(pack_row(), row_key(key, text))
    original_text = F.col("row")[text]
    removed_lines = F.col("removed_lines")

    def remove_lines(chunks: Column) -> Column:
        def filter_retained(line_values: Column) -> Column:
            return F.transform(
                F.array_except(_array_indices(line_values), removed_lines),
                lambda i: line_values[i],
            )

        return F.struct(
            F.array_join(let(F.flatten(chunks), filter_retained), "\n").alias("text"),
            F.array_except(
                _array_indices(chunks),
                let(_line_chunk_indices(chunks), filter_retained),
            ).alias("emptied"),
        )

    cleaned = F.when(
        removed_lines.isNotNull(), let(chunking.chunks(original_text), remove_lines)
    )
    joined = shuffle_hash_join(
        rows, _find_duplicate_lines(docs, chunking, key, text), "row_key", "left"
    )
    new_columns = {
        text: F.coalesce("cleaned.text", original_text),
        "removed_chunks": F.coalesce("cleaned.emptied", F.array().cast("array<int>")),
        "n_removed_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
    }
    return unpack_rows(joined.withColumn("cleaned", cleaned), docs.columns, new_columns)


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, i: i)


def _line_chunk_indices(chunks: Column) -> Column:
    """Return the chunk index of each line."""
    return F.flatten(
        F.transform(chunks, lambda chunk, i: F.array_repeat(i, F.size(chunk)))
    )


def _find_equal_runs(items: Column) -> Column:
    """Return the `first` and `last` index of each run of equal items."""

    def find_run_edges(offset: int) -> Column:
        return F.filter(
            _array_indices(items),
            lambda i: ~items[i].eqNullSafe(F.get(items, i + offset)),
        )

    return F.arrays_zip(
        find_run_edges(-1).alias("first"), find_run_edges(1).alias("last")
    )


def _pack_span(first: Column, last: Column) -> Column:
    """Pack `first` and `last - first` into a BIGINT, so set operations on spans take linear time.

    Spark hashes a BIGINT by XORing its halves, so two nearby line indices would cancel out.
    """
    return F.shiftleft(first.cast("long"), 32) + (last - first)


def _unpack_span(span: Column) -> tuple[Column, Column]:
    first = F.shiftright(span, 32).cast("int")
    return first, first + span.bitwiseAND(0xFFFFFFFF).cast("int")


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _map_spans(spans: Column, value: Callable[[Column], Column]) -> Column:
    """Explode the `spans` of the `text` column into rows, applying `value` to each span's bytes."""

    def build_span_struct(lines: Column, span: Column) -> Column:
        span_lines = F.transform(F.sequence(*_unpack_span(span)), lambda i: lines[i])
        return F.struct(
            span.alias("span"), value(F.array_join(span_lines, "\n").cast("binary"))
        )

    text_lines = F.split("text", "\n")
    return F.inline(
        let(
            text_lines,
            lambda lines: F.transform(spans, lambda s: build_span_struct(lines, s)),
        )
    )


def _find_duplicate_lines(
    docs: DataFrame, chunking: ChunkingConfig, key: str, text: str
) -> DataFrame:
    """Return the line indices to remove (`removed_lines`) for each `row_key` with duplicates."""
    texts = docs.select(
        quoted_col(key).alias("key"), row_key(key, text), quoted_col(text).alias("text")
    )
    spans = let(chunking.chunks(F.col("text")), chunking.spans)
    hashes = materialize(
        texts.select(
            "row_key",
            _map_spans(spans, lambda content: _chunk_hash(content).alias("hash")),
        )
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_spans = materialize(
        shuffle_hash_join(hashes, duplicate_hashes, "hash", "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set("span").alias("spans"))
    )
    sort_key = F.struct(
        F.col("key").isNull().alias("unkeyed"), "key", "row_key", "span"
    )
    occurrences = materialize(
        shuffle_hash_join(texts, candidate_spans, "row_key")
        .select(
            "key",
            "row_key",
            _map_spans(F.col("spans"), lambda content: content.alias("bytes")),
        )
        .select(
            sort_key.alias("place"), "bytes", _chunk_hash(F.col("bytes")).alias("hash")
        )
    )
    first_occurrences = materialize(
        occurrences.groupBy("hash", "bytes").agg(F.min("place").alias("first"))
    )
    start, end = _unpack_span(F.col("place.span"))
    _, first_end = _unpack_span(F.col("first.span"))
    return materialize(
        occurrences.join(first_occurrences.hint("merge"), ["hash", "bytes"])
        .filter(
            (F.col("place.row_key") != F.col("first.row_key")) | (start > first_end)
        )
        .select("place.row_key", F.explode(F.sequence(start, end)).alias("line"))
        .groupBy("row_key")
        .agg(F.collect_set("line").alias("removed_lines"))
    )
