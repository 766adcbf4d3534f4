import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    multivariate_hypergeometric,
    named_weights,
    permuted_block,
    plan_mix,
    split_quotas,
    count_sampled_words,
)
from tests.compare import row_multiset
from tests.llm.corpus import (
    collect_as_dicts,
    make_df,
    generate_text,
    uses_python_udf,
    untouched,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id LONG, source STRING, text STRING"
SMALL_MIX_SETTINGS = MixSettings(block_words=50, shard_words=1000, min_shards=3)


def reference_mix_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(2 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            n: 2 * sizes[n] if n in capped else remaining * weights[n] / uncapped_weight
            for n in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_sample_corpus_meets_mix_targets(spark, corpus_dir, corpus):
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    docs = {
        doc["doc_id"]: (doc["source"], len(split_words(doc["text"]))) for doc in corpus
    }
    for source, size in docs.values():
        sizes[source] += size
        max_doc_size[source] = max(max_doc_size[source], size)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_mix_targets(
        sizes, {n: (3, 1, 2)[i % 3] for i, n in enumerate(sorted_sources)}
    )
    rows = collect_as_dicts(queries.source_mix(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, size, 2 * size)
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_size[name] / 2
        for name in sizes
    )


@pytest.mark.parametrize("counts", [[3, 0, 2, 4], [3, 2, 4], [0, 3, 0, 2, 4]])
def test_draws_follow_multivariate_hypergeometric_distribution(spark, counts):
    trials = 20_000
    distribution_args = (F.lit(counts), F.lit(4))
    draws_df = spark.range(trials).select(
        multivariate_hypergeometric(*distribution_args, F.col("id"))
    )
    outcome_counts = Counter(tuple(row[0]) for row in draws_df.collect())
    assert len(outcome_counts) == 11
    for outcome, observed in outcome_counts.items():
        expected = trials * math.prod(map(math.comb, counts, outcome)) / math.comb(9, 4)
        assert sum(outcome) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark, shards):
    quotas = {0: 30_000, 1: 0, 2: 1, 3: 999, 4: 9_000}
    sources_df = make_df(spark, quotas.items(), "source_no INT, quota LONG")
    slots, loads = defaultdict(list), Counter()
    for shard, source, first_slot, num_blocks in split_quotas(
        sources_df, shards, seed=1
    ).collect():
        slots[source] += range(first_slot, first_slot + num_blocks)
        loads[shard] += num_blocks
        assert (
            abs(num_blocks - quotas[source] / shards)
            < 6 * math.sqrt(quotas[source] / shards) + 2
        )
    assert all(
        sorted(slots[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        sorted(loads) == list(range(shards))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_split_quotas_preserves_totals_for_many_sources(spark):
    sources_df = spark.range(100_000).selectExpr(
        "int(id) AS source_no", "id % 3 + 1 AS quota"
    )
    allocated_df = (
        split_quotas(sources_df, 4, seed=1).groupBy("source_no").agg(F.sum("blocks"))
    )
    assert row_multiset(allocated_df) == row_multiset(sources_df)


def test_permuted_blocks_are_unique_and_in_range_for_any_quota(spark):
    slots_df = spark.range(1024).withColumn(
        "quota", F.explode(F.lit([1, 2, 999, 1024, 10**13]))
    )
    block = permuted_block(
        F.col("quota") - F.col("id") - 1, F.col("quota"), F.xxhash64("quota")
    )
    blocks_df = slots_df.filter("id < quota").groupBy("quota").agg(F.collect_set(block))
    for quota, blocks in blocks_df.collect():
        assert (
            len(blocks) == min(quota, 1024) and 0 <= min(blocks) <= max(blocks) < quota
        )


def test_shards_match_plan_and_plan_is_independent_of_partitioning(spark):
    docs_df = make_df(
        spark,
        [(n, "aab"[n % 3], generate_text(n, 5 + n % 20)) for n in range(1500)],
        SCHEMA,
    )
    weights = named_weights({"a": 1, "b": 1})
    plan = plan_mix(docs_df, weights, SMALL_MIX_SETTINGS)
    mixed_df = mix_sources(docs_df, plan).withColumn("task", F.spark_partition_id())
    rows = collect_as_dicts(mixed_df)
    doc_counts = Counter(row["doc_id"] for row in rows)
    assert not uses_python_udf(mixed_df)
    assert all(
        row["taken"] == row["size"] * doc_counts[row["key"]]
        for row in collect_as_dicts(count_sampled_words(plan))
    )
    assert all(row["task"] == row["shard"] for row in rows)
    assert len({(row["shard"], row["source"]) for row in rows}) == 2 * plan.shards
    first_shard = [row["source"] for row in rows if row["shard"] == 0]
    assert (
        sum(a != b for a, b in zip(first_shard, first_shard[1:])) > len(first_shard) / 4
    )
    assert row_multiset(
        plan_mix(docs_df.repartition(5), weights, SMALL_MIX_SETTINGS).draws
    ) == row_multiset(plan.draws)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [(None, None, "a b c")] * 3 + [
        (1, "x", None),
        (1, "x", ""),
        (2, "", "long " * 100_000),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, SCHEMA))
    plan = plan_mix(docs_df, cyclic_weights([1]), MixSettings(volume=5.0))
    sampled = Counter(
        (row["key"], row["taken"])
        for row in collect_as_dicts(count_sampled_words(plan))
    )
    assert sampled == {(None, 6): 3, (1, 0): 2, (2, 200_000): 1}
    mixed_rows = collect_as_dicts(mix_sources(docs_df, plan))
    assert Counter(row["doc_id"] for row in mixed_rows) == {None: 6, 2: 2}
    assert all(untouched(row, but=["shard"]) for row in mixed_rows)


def test_excludes_unweighted_source_and_handles_empty_input(spark):
    docs_df = make_df(
        spark, [(n, "ab"[n % 2], "four words in all") for n in range(40)], SCHEMA
    )
    plan = plan_mix(docs_df, named_weights({"b": 2}), MixSettings(volume=0.25))
    assert [row["source"] for row in collect_as_dicts(mix_sources(docs_df, plan))] == [
        "b"
    ] * 10
    empty_plan = plan_mix(docs_df.limit(0), cyclic_weights([1]))
    assert (
        count_sampled_words(empty_plan).count()
        == mix_sources(docs_df.limit(0), empty_plan).count()
        == 0
    )
