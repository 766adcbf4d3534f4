"""Group near-duplicate documents using LSH on min-max hash signatures and exact verification.

Documents with identical shingle sets collapse into one *node*, so exact duplicates add no cost.
Nodes whose signatures match in a band share a *bucket*. Full sets are compared in *tiles* of
bounded size. Each tile emits only a spanning forest of its matches, so no step enumerates all pairs
in a group:

1. Assign each node to at most two tiles, alongside nodes it shares a bucket with. This resolves
   almost all near-duplicate groups in linear time.
2. In buckets that still span several components, prune nodes whose component shares too few
   shingles with the others to match. This resolves buckets caused by a common passage.
3. Assign each remaining node to one tile per block of nodes it still shares a bucket with.

Every pair in a bucket is therefore connected, proven dissimilar, or compared directly.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm import arrays
from meterlake.llm.components import (
    connected_components,
    find_local_roots,
    with_component_root,
)
from meterlake.llm.rows import (
    shuffle_hash_join,
    join_skewed_summary,
    let,
    quoted_col,
    deduplicate_by_row_key,
    row_key,
    pack_row,
)
from meterlake.llm.shingles import MinMaxHash, shingle_sets, jaccard_adjacency_matrix
from meterlake.session import materialize, session_settings

# Texts are processed in slices, so a larger Arrow batch would only use more off-heap memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * arrays.SLICE_BYTES)
}
_TILE_ROWS = 256
_SMALL_BUCKET = 8
_ANY_KIND = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have at least `percent` Jaccard similarity.

    A block holds up to roughly `block_nodes` sets and `block_shingles` shingles, and a tile up to
    two blocks. These limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    hashing: MinMaxHash = field(default_factory=MinMaxHash)
    block_nodes: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.block_nodes) < 1:
            raise ValueError("percent must be from 1 to 100, and all sizes positive")


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `key`, n_shingles, component_id (the component's minimum key) and kept per input row.

    `kept` is true if the key equals the component ID. A null text or one without words has no
    shingles and never matches. Duplicate rows are treated as exact duplicates, and each is
    returned. A null key is the component ID only if the component has no other keys. Long texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_representatives(docs, likeness, key, text).select(
        F.col("key").alias(key),
        "n_shingles",
        F.col("leader.key").alias("component_id"),
        F.col("key").eqNullSafe(F.col("leader.key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the minimum key in each group, unchanged. Ties keep only one row."""
    representatives = _with_representatives(docs, likeness, key, text).filter(
        "row_key = leader.row_key"
    )
    other_columns = let(
        F.col("row"), lambda row: F.to_json(row.dropFields(f"`{text}`"))
    )
    rows = deduplicate_by_row_key(
        docs.select(pack_row(), row_key(key, text)), other_columns
    )
    return shuffle_hash_join(
        rows, representatives.select("row_key").distinct(), "row_key"
    ).select("row.*")


def _with_representatives(
    docs: DataFrame, likeness: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return key, row_key, n_shingles and `leader` for each input row.

    `leader` holds the key and row_key of the group's representative.
    """
    texts = docs.select(
        quoted_col(key).alias("key"), row_key(key, text), quoted_col(text).alias("text")
    )
    sketch_schema = StructType.fromDDL(
        "n_shingles LONG, set_digest BINARY, buckets ARRAY<LONG>"
    )
    sketches = texts.mapInArrow(
        partial(_compute_sketches, likeness=likeness),
        StructType([*texts.schema[:2], *sketch_schema]),
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        # Materialize the generated IDs with their rows so they are stable across task retries.
        sketches = materialize(
            sketches.withColumn("number", F.monotonically_increasing_id())
        )
    non_empty = sketches.filter("n_shingles > 0")
    duplicate_sets = (
        non_empty.groupBy("set_digest")
        .agg(F.min("number").alias("node"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = materialize(
        join_skewed_summary(non_empty, duplicate_sets, "set_digest")
        .filter("number != node")
        .select("number", "node")
    )
    nodes = non_empty.join(duplicates, "number", "left_anti").withColumnRenamed(
        "number", "node"
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        roots = _find_components(nodes, sketches, texts, likeness)

    rows = sketches.select("key", "row_key", "n_shingles", "number")
    rows = materialize(
        with_component_root(
            with_component_root(rows, duplicates, "number", "node"), roots
        )
    )
    sort_key = F.struct(F.col("key").isNull().alias("unkeyed"), "key", "row_key")
    groups = rows.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("members")
    )
    joined = join_skewed_summary(rows, groups.filter("members > 1"), "root", "left")
    return joined.withColumn("leader", F.coalesce("leader", sort_key))


def _find_components(
    nodes: DataFrame, sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected component roots of the similarity graph over `nodes`."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    entries = materialize(
        join_skewed_summary(
            entries, shared_buckets.drop("count"), "bucket", "left_semi"
        )
    )
    initial_assignments = materialize(_initial_tile_assignments(entries, likeness))
    candidates = sketches.select(F.col("number").alias("node"), "row_key").join(
        initial_assignments, "node", "semi"
    )
    texts = shuffle_hash_join(deduplicate_by_row_key(texts), candidates, "row_key")
    texts = materialize(texts.select("node", "text"))

    def verify_and_merge(
        assignments: DataFrame, known_roots: DataFrame | None = None
    ) -> DataFrame:
        tiles = shuffle_hash_join(texts, assignments, "node")
        tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        edges = tiles.mapInArrow(
            partial(_verify_candidate_pairs, likeness=likeness), "a LONG, b LONG"
        )
        return connected_components(edges, known_roots)

    roots = verify_and_merge(initial_assignments.withColumn("root", F.col("node")))
    unresolved = materialize(
        _filter_unresolved_buckets(with_component_root(entries, roots))
    )
    if unresolved.isEmpty():
        return roots
    unresolved = materialize(
        _filter_unresolved_buckets(
            materialize(_filter_by_shingle_overlap(unresolved, texts, likeness))
        )
    )
    if unresolved.isEmpty():
        return roots
    return verify_and_merge(_remaining_tile_assignments(unresolved, likeness), roots)


def _initial_tile_assignments(
    entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (tile, node) assignments for the first pass.

    Nodes are grouped both by the smallest set they share a bucket with and by their largest bucket.
    The two groupings partition a large group differently, which connects its blocks.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct("n_shingles", "node")).alias("smallest"),
        F.count("*").alias("size"),
    )
    largest_bucket = F.max(
        F.when(F.col("size") > _SMALL_BUCKET, F.struct("size", "bucket"))
    )["bucket"]
    nodes = materialize(
        join_skewed_summary(entries, buckets, "bucket")
        .groupBy("node", "n_shingles")
        .agg(F.min("smallest")["node"].alias("pivot"), largest_bucket.alias("fullest"))
    )
    blocking_key = F.explode(F.array_compact(F.array("pivot", "fullest")))
    block_assignments = _assign_blocks(
        nodes.withColumn("family", blocking_key), likeness
    )
    pivots = block_assignments.filter("family = pivot").select("block", "pivot")
    return (
        block_assignments.select("block", "node")
        .union(pivots)
        .distinct()
        .toDF("tile", "node")
    )


def _assign_blocks(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add `block` by hash-partitioning each `family` into enough blocks to meet the size limits."""
    shingle_fraction = F.col("n_shingles") / likeness.block_shingles
    n_blocks = F.ceil(
        F.sum(F.greatest(shingle_fraction, F.lit(1 / likeness.block_nodes)))
    )
    large_families = (
        nodes.groupBy("family").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node", "family"), "blocks"))
    return join_skewed_summary(nodes, large_families, "family", "left").withColumn(
        "block", block
    )


def _min_neighbor_label(entries: DataFrame, labeled_entries: DataFrame) -> DataFrame:
    """Return, for each node, the minimum `label` among the `labeled_entries` in its buckets."""
    min_label = F.min("label").alias("label")
    neighbor_labels = join_skewed_summary(
        entries, labeled_entries.groupBy("bucket").agg(min_label), "bucket"
    )
    return materialize(
        neighbor_labels.groupBy("node", "n_shingles", "root").agg(min_label)
    )


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in multi-root buckets, adding the bucket's minimum set size as `smallest`."""
    entries = entries.select("bucket", "node", "n_shingles", "root")
    buckets = entries.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed"),
        F.min("n_shingles").alias("smallest"),
    )
    return join_skewed_summary(entries, buckets.filter("mixed").drop("mixed"), "bucket")


def _filter_by_shingle_overlap(
    entries: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep entries whose component shares enough shingles with others to match in their bucket."""
    members = shuffle_hash_join(
        texts, entries.select("node", "root").distinct(), "node"
    ).drop("node")
    component_shingles = members.mapInArrow(
        partial(_emit_component_shingles, likeness=likeness), "root LONG, shingle LONG"
    ).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("root").alias("root"), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    shared_counts = (
        component_shingles.select("root", F.lit(1).alias("share"))
        .union(exclusive_shingles.select("root", F.lit(-1)))
        .groupBy("root")
        .agg(F.sum("share").alias("shared"))
    )
    n_shared = F.col("shared")
    n_shingles = F.col("n_shingles")
    percent = likeness.percent
    return join_skewed_summary(entries, shared_counts, "root").filter(
        (100 * n_shared >= percent * n_shingles)
        & ((100 + percent) * n_shared >= percent * (n_shingles + F.col("smallest")))
    )


def _remaining_tile_assignments(
    entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (tile, node, root), with a tile per pair of blocks with different roots in a bucket.

    Each large component gets its own `kind`, so its blocks are compared only with blocks outside
    the component, never with each other.
    """
    # Propagate labels two hops so that neighboring nodes are packed into few blocks.
    nodes = _min_neighbor_label(entries, entries.withColumn("label", F.col("node")))
    nodes = _min_neighbor_label(
        entries, entries.join(nodes.select("node", "label"), "node")
    )
    large_components = (
        nodes.groupBy("root").count().filter(F.col("count") >= likeness.block_nodes)
    )
    nodes = join_skewed_summary(
        nodes, large_components.select("root", F.expr("root AS kind")), "root", "left"
    )
    nodes = nodes.fillna({"kind": _ANY_KIND}).withColumn(
        "family", F.xxhash64("label", "kind")
    )
    block_assignments = _assign_blocks(nodes, likeness).select("node", "kind", "block")
    entries = materialize(entries.join(block_assignments, "node"))
    bucket_blocks = entries.groupBy(
        "bucket", F.expr("kind AS other_kind"), F.expr("block AS other")
    ).agg(F.min("root").alias("least_root"), F.max("root").alias("greatest_root"))
    candidate_blocks = bucket_blocks.join(
        entries.select("bucket", "kind").distinct(), "bucket"
    ).filter((F.col("kind") != F.col("other_kind")) | (F.col("kind") == _ANY_KIND))
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    return (
        join_skewed_summary(entries, candidate_blocks, ["bucket", "kind"])
        .filter("root != least_root OR root != greatest_root")
        .select(tile, "node", "root")
        .distinct()
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    hasher = likeness.hashing
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"]):
            sets = list(shingle_sets(batch["text"][row_slice], likeness.shingle_words))
            buckets = hasher.buckets(
                np.stack([hasher.signature(shingles) for shingles in sets])
            )
            offsets = pa.array(np.arange(len(sets) + 1) * hasher.bands, pa.int32())
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "row_key": batch["row_key"][row_slice],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
                }
            )


def _emit_component_shingles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield (root, shingle) pairs, deduplicated within each slice of texts."""
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"]):
            sets = list(shingle_sets(batch["text"][row_slice], likeness.shingle_words))
            roots = np.repeat(
                batch["root"][row_slice].to_numpy(),
                [len(shingles) for shingles in sets],
            )
            pairs = pa.table(
                {"root": roots, "shingle": np.concatenate(sets).view(np.int64)}
            )
            distinct_pairs = pairs.group_by(
                pairs.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_pairs.to_batches()


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield, for each tile, edges that connect the same roots as all of its verified matches."""
    for table in arrays.rebatch_by_group(batches, "tile", _TILE_ROWS):
        sets = list(
            shingle_sets(table["text"].combine_chunks(), likeness.shingle_words)
        )
        roots = table["root"].to_numpy()
        groups = np.arange(len(roots))
        tile_bounds = arrays.run_bounds(table["tile"].to_numpy()).tolist()
        for start, stop in zip(tile_bounds, tile_bounds[1:]):
            adjacency = jaccard_adjacency_matrix(sets[start:stop], likeness.percent)
            groups[start:stop] = start + find_local_roots(adjacency)
        min_roots = roots.copy()
        np.minimum.at(min_roots, groups, roots)
        yield pa.record_batch({"a": roots, "b": min_roots[groups]}).filter(
            roots != min_roots[groups]
        )
