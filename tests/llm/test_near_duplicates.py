import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterlake.llm.components import connected_components
from meterlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from meterlake.llm.shingles import MinMaxHash
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dicts,
    make_df,
    create_docs_df,
    generate_text,
    untouched,
    with_clashing_columns,
    split_words,
)


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_words: int
) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets, groups = list(map(extract_shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and groups[i] != groups[j] and 180 * len(a & b) >= 80 * (len(a) + len(b)):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return Counter(
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_min_and_max_hashes_estimate_similarity_without_bias():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash()
    hash_sets = rng.integers(2**64, size=(400, 100), dtype=np.uint64)
    matches = np.array(
        [hasher.signature(h[:80]) == hasher.signature(h[20:]) for h in hash_sets]
    )
    min_matches, max_matches = np.split(matches, 2, axis=1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.6, 0.6), abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.65 * min_matches.mean(axis=1).var()


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(10, 110), 100)
    edges_df = make_df(
        spark, [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (5, 5)], "a LONG, b LONG"
    )
    roots = dict(connected_components(edges_df).collect())
    assert roots == {2: 1, **dict.fromkeys(range(11, 110), 10)}


def test_groups_match_brute_force_for_borderline_pairs_and_shared_passage(spark):
    base_text = generate_text("base", 70)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base_text, n, 2 + n % 2) for n in range(150)]
    texts += [f"{passage} {generate_text(n, 4 + n % 40)}" for n in range(120)]
    texts.append(generate_text("drift", 200))
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 3))
    random.Random(1).shuffle(texts)
    expected = brute_force_duplicate_groups(texts, 4)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 250
    config = SimilarityConfig(shingle_words=4, block_nodes=8)
    assert (
        row_multiset(group_near_duplicates(create_docs_df(spark, texts), config))
        == expected
    )


def test_handles_threshold_boundary_edge_cases_and_conflicting_columns(spark):
    at_threshold = generate_text("at", 14)
    below_threshold = generate_text("below", 103)
    long_text = generate_text("long", 200_000)
    texts = [
        at_threshold,
        at_threshold.rsplit(" ", 2)[0],
        below_threshold,
        below_threshold.rsplit(" ", 20)[0],
        long_text,
        apply_random_edits(long_text, 0, 500),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\nWORDS", "É", "é"]
    groups_df = group_near_duplicates(
        with_clashing_columns(create_docs_df(spark, texts))
    )
    assert row_multiset(groups_df) == brute_force_duplicate_groups(texts, 5)
    assert [row.component_id for row in groups_df.orderBy("doc_id").take(6)] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    a, b, c = (generate_text(seed, 100) for seed in "abc")
    rows = [
        (None, a),
        (3, a),
        (3, a),
        (4, a + " more"),
        (3, b),
        (None, c),
        (8, None),
        (9, None),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    deduped_rows = collect_as_dicts(drop_near_duplicates(docs_df))
    expected = [(3, a), (3, b), (None, c), (8, None), (9, None)]
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        expected
    )
    assert all(map(untouched, deduped_rows))
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
