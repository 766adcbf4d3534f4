"""Mix data sources to target weights using native Spark expressions.

1. Each source gets a target word count: its weighted share, capped by the epoch limit.
2. A source's documents are concatenated in random order, repeating until the target is reached.
   That stream is split into blocks, and the block count is the source's exact quota.
3. A binary tree splits the quotas across the output shards. Each node samples its left child from a
   multivariate hypergeometric distribution, so the shards are composed as if all blocks had been
   globally shuffled, and their sizes differ by at most one block.
4. Each shard takes its own range of every source's permuted blocks and shuffles them locally.

Planning uses only document sizes, and a large source's running sum is computed in parallel buckets.
Only the sources table (one row per source) is ever processed by a single task. All randomness comes
from seeded hashes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.structs import named_struct
from meterlake.llm.rows import (
    WORD_PATTERN,
    div,
    let,
    deduplicate_by_row_key,
    unpack_rows,
)
from meterlake.operators.joins import join_null_safe
from meterlake.operators.running import running_sum
from meterlake.session import materialize

# The stride is prime, so it visits every block exactly once for any smaller block count.
_BLOCK_STRIDE = 618_033_988_749_894_923
_ROWS_PER_BUCKET = 512
_MAX_BUCKETS = 1 << 20
_LEVELS_PER_TASK = 8


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    The mix has `volume` times the corpus word count, with each source capped at `max_epochs` times
    its own. Blocks of `block_words` are assigned to at least `min_shards` shards of up to
    `shard_words` each.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 8_192
    shard_words: int = 4_194_304
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.volume,
            self.max_epochs,
            self.block_words,
            self.shard_words,
            self.min_shards,
        )
        if min(sizes) <= 0:
            raise ValueError("all sizes of a mix must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    sources    source, source_no, source_size, weight, target and quota (in blocks)
    documents  one row per input row: row_key, twin (index among duplicate rows), key, source_no,
               size, offset (in words, within the shuffled source), source_size and target
    draws      one row per sampled copy of a document: row_key, twin, epoch, shard and shard_order
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame
    shards: int


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("source_no") % len(weights)
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan how many times each document is sampled and which shards it is assigned to.

    `weight` is an expression over `source`, `source_no` and `source_size`. A source's shortfall is
    redistributed by weight among the others. Documents are never truncated, so a source deviates
    from its target by at most half a document.

    Null is treated as a regular source, and keys may be null or duplicated. Null or empty texts
    have size 0 and are never sampled. Duplicate rows are separate documents. Empty input gives an
    empty plan. The plan depends on the rows and the seed, not on row order or partitioning.
    """
    row = F.col("row")
    word_count = F.regexp_count(
        F.coalesce(row[text], F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize(
        _with_row_key(docs)
        .select(
            "row_key",
            row[key].alias("key"),
            row[source].alias("source"),
            word_count.alias("size"),
        )
        .groupBy("row_key", "key", "source", "size")
        .agg(F.count("*").alias("twins"))
        .withColumn("words", F.col("size") * F.col("twins"))
    )
    sources = materialize(_compute_source_targets(doc_sizes, weight, settings))
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(
        settings.min_shards, -(-n_blocks * settings.block_words // settings.shard_words)
    )
    documents = materialize(_assign_shuffled_offsets(doc_sizes, sources, settings.seed))
    block_assignments = _assign_blocks_to_shards(
        split_quotas(sources, n_shards, settings.seed), sources, settings.seed
    )

    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
    )
    sort_key = F.xxhash64("row_key", "twin", "epoch", F.lit(settings.seed))
    draws = (
        documents.filter("size > 0")
        .withColumn("epoch", F.explode(epochs))
        .filter(start + F.col("size") / 2 < F.col("target"))
        .withColumn("block", div(start, settings.block_words))
        .join(materialize(block_assignments), ["source_no", "block"])
        .select("row_key", "twin", "epoch", "shard", sort_key.alias("shard_order"))
    )
    return MixPlan(sources.drop("rows"), documents, draws, n_shards)


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` as often as `plan` samples it, one shuffled shard per partition.

    Adds `shard`, `shard_order` and `epoch`, replacing any columns with those names.
    """
    sampled = (
        deduplicate_by_row_key(_with_row_key(docs))
        .join(plan.draws, "row_key")
        .repartitionById(plan.shards, "shard")
        .sortWithinPartitions("shard", "shard_order")
    )
    new_columns = {name: F.col(name) for name in ("shard", "shard_order", "epoch")}
    return unpack_rows(sampled, docs.columns, new_columns)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return key, size, source_size, target and taken (total words sampled) for each input row."""
    draw_counts = plan.draws.groupBy("row_key", "twin").count()
    sampled_words = F.col("size") * F.coalesce("count", F.lit(0))
    return plan.documents.join(draw_counts, ["row_key", "twin"], "left").select(
        "key", "size", "source_size", "target", sampled_words.alias("taken")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct and add a `row_key` shared only by identical rows."""
    json_options = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    row_key = F.unhex(F.substring(F.sha2(F.to_json("row", json_options), 256), 1, 32))
    # The generator hides the struct from the optimizer, which would otherwise infer constraints
    # from the key. The number of those constraints doubles with every column.
    rows = docs.select(F.explode(F.array(F.struct("*"))).alias("row"))
    return rows.withColumn("row_key", row_key)


def _hash_to_uniform(*values: Column) -> Column:
    """Hash `values` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of capacity per unit weight. Each gives a candidate level: remaining
    words over remaining weight, assuming all preceding sources are saturated. The actual level is
    the maximum candidate.
    """
    capacity = F.when(
        F.col("weight") > 0, F.col("source_size") * float(settings.max_epochs)
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    saturation_window = Window.orderBy(F.try_divide(capacity, "weight"), "source_no")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(
        settings.volume
    ) - F.coalesce(F.sum(capacity).over(preceding_window), F.lit(0.0))
    remaining_weight = F.sum("weight").over(full_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0.0)
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("rows"))
        .withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn("level", F.coalesce(F.max("level").over(full_window), F.lit(0.0)))
        .withColumn("target", F.least(capacity, F.col("level") * F.col("weight")))
        .withColumn("quota", F.ceil(F.col("target") / settings.block_words))
        .drop("level")
    )


def _assign_shuffled_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each document its word `offset` within a random ordering of its source."""
    sort_key = F.struct(
        _hash_to_uniform(F.col("row_key"), F.lit(seed)).alias("place"), "row_key"
    )
    n_buckets = F.least(F.ceil(F.col("rows") / _ROWS_PER_BUCKET), F.lit(_MAX_BUCKETS))
    rows = join_null_safe(doc_sizes, sources, ["source"]).withColumn("turn", sort_key)
    bucket = F.floor(F.col("turn.place") * n_buckets)
    offset = F.col("running") - F.col("words") + F.col("twin") * F.col("size")
    return (
        running_sum(rows, ["source_no"], order="turn", value="words", block=bucket)
        .withColumn("twin", F.explode(F.sequence(F.lit(0), F.col("twins") - 1)))
        .withColumn("offset", offset)
        .select(
            "row_key",
            "twin",
            "key",
            "source_no",
            "size",
            "offset",
            "source_size",
            "target",
        )
    )


def split_quotas(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each source's `quota` into per-shard slot ranges: (shard, source_no, first, blocks)."""
    root_share = F.struct(
        "source_no", F.expr("0L AS first"), F.col("quota").alias("blocks")
    )
    nodes = sources.filter("quota > 0").agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("width"),
        F.sort_array(F.collect_list(root_share)).alias("shares"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(_split_node(seed)))
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(1 << _LEVELS_PER_TASK, "shard")
    return nodes.select("shard", F.inline("shares"))


def _split_node(seed: int) -> Column:
    """Split a tree node, which holds `shares` for `width` shards starting at `shard`, in two."""
    shard, width = F.col("shard"), F.col("width")
    left_width = F.shiftright(width, 1)
    counts = F.col("shares.blocks")
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    salt = F.xxhash64(F.lit(seed), shard, width)

    def build_node(first_shard: Column, shard_count: Column, shares: Column) -> Column:
        non_empty_shares = F.filter(shares, lambda share: share["blocks"] > 0)
        return named_struct(
            {"shard": first_shard, "width": shard_count, "shares": non_empty_shares}
        )

    def get_remaining_share(share: Column, left_count: Column) -> Column:
        shifted = share.withField("first", share["first"] + left_count)
        return shifted.withField("blocks", share["blocks"] - left_count)

    def build_children(left_counts: Column) -> Column:
        left = F.zip_with(
            "shares", left_counts, lambda share, count: share.withField("blocks", count)
        )
        right = F.zip_with("shares", left_counts, get_remaining_share)
        children = F.array(
            build_node(shard, left_width, left),
            build_node(shard + left_width, width - left_width, right),
        )
        return F.filter(children, lambda child: F.size(child["shares"]) > 0)

    return let(
        multivariate_hypergeometric(counts, div(total * left_width, width), salt),
        build_children,
    )


def multivariate_hypergeometric(counts: Column, draws: Column, salt: Column) -> Column:
    """Sample `draws` items without replacement from `counts` and return the count per category.

    Counts are summed pairwise into a binary tree, and the draws are split top-down through its
    levels. This takes about one univariate sample per category and copies each array at most once
    per level.
    """

    def get_pair(level: Column, i: Column) -> tuple[Column, Column]:
        return tuple(
            F.coalesce(F.get(level, 2 * i + offset), F.lit(0)) for offset in (0, 1)
        )

    def add_level(levels: Column, _: Column) -> Column:
        pair_indices = F.sequence(F.lit(0), div(F.size(levels[0]) - 1, 2).cast("int"))
        return F.concat(
            F.array(F.transform(pair_indices, lambda i: add(*get_pair(levels[0], i)))),
            levels,
        )

    def split_level(parent_draws: Column, level: Column) -> Column:
        def split_draws(count: Column, i: Column) -> Column:
            left, right = get_pair(level, i)
            hits = _hypergeometric(
                left + right, left, count, F.xxhash64(salt, F.size(level), i)
            )
            return let(hits, lambda left_count: F.array(left_count, count - left_count))

        return F.slice(
            F.flatten(F.transform(parent_draws, split_draws)), 1, F.size(level)
        )

    heights = F.sequence(F.lit(1), F.length(F.bin(F.size(counts))))
    levels = F.aggregate(heights, F.array(counts.cast("array<long>")), add_level)
    return F.aggregate(levels, F.array(draws.cast("long")), split_level)


def _hypergeometric(
    total: Column, marked: Column, draws: Column, salt: Column
) -> Column:
    """Sample the number of `marked` items drawn, using the Gumbel-max trick.

    By Hoeffding's bound, outcomes further than `max_deviation` from the mean have a total
    probability below 1e-21, so they are skipped.
    """
    mean = marked.cast("double") * draws / F.greatest(total, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(marked, draws))
    min_hits = F.greatest(
        F.lit(0), draws + marked - total, F.floor(mean - max_deviation)
    )
    max_hits = F.least(marked, draws, F.ceil(mean + max_deviation))

    def update_best(acc: Column, hits: Column) -> Column:
        noise = -F.ln(-F.ln(_hash_to_uniform(salt, hits)))
        candidate = named_struct({"score": acc["log_odds"] + noise, "hits": hits})
        ratio = (
            (marked - hits)
            / (hits + 1)
            * (draws - hits)
            / (total - marked - draws + hits + 1)
        )
        return named_struct(
            {
                "log_odds": acc["log_odds"] + F.ln(ratio),
                "best": F.greatest(acc["best"], candidate),
            }
        )

    initial_best = named_struct({"score": F.lit(float("-inf")), "hits": min_hits})
    initial_state = named_struct({"log_odds": F.lit(0.0), "best": initial_best})
    return F.aggregate(
        F.sequence(min_hits, max_hits),
        initial_state,
        update_best,
        lambda acc: acc["best"]["hits"],
    )


def permuted_block(slot: Column, quota: Column, salt: Column) -> Column:
    """Map `slot` to a block index using an affine permutation of [0, `quota`)."""
    return F.pmod(slot.cast("decimal(19, 0)") * _BLOCK_STRIDE + salt, quota).cast(
        "long"
    )


def _assign_blocks_to_shards(
    shares: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Map each shard's slot ranges to permuted blocks, returning (source_no, block, shard)."""
    slots = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    block = permuted_block(
        F.col("slot"), F.col("quota"), F.xxhash64("source_no", F.lit(seed))
    )
    return (
        shares.join(sources.select("source_no", "quota"), "source_no")
        .withColumn("slot", F.explode(slots))
        .select("source_no", block.alias("block"), "shard")
    )
