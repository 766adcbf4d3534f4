import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import queries, repeats
from meterlake.llm.repeats import remove_duplicate_substrings
from meterlake.llm.suffix_sort import hash_bases, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_as_dicts,
    make_df,
    create_docs_df,
    generate_text,
    untouched,
    with_clashing_columns,
)


def brute_force_repeated_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data: bytes):
        return (
            hash(data[offset : offset + window])
            for offset in range(len(data) - window + 1)
        )

    counts = Counter(
        window_hash for data in encoded for window_hash in hash_windows(data)
    )
    spans = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def assert_spans_match_brute_force(spark, texts, window, **options):
    rows_by_id = collect_by_key(
        remove_duplicate_substrings(
            with_clashing_columns(create_docs_df(spark, texts)), window, **options
        )
    )
    for doc_id, spans in enumerate(brute_force_repeated_spans(texts, window)):
        row = rows_by_id[doc_id]
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == remove_spans(texts[doc_id], spans)
        assert untouched(row, but=["removed_spans"])


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab"), min_size=2, max_size=120).map(bytes),
    st.booleans(),
)
def test_suffixes_are_sorted_despite_hash_collisions(data, weak_base_first):
    starts = np.arange(len(data))
    group_bounds = np.array([0, len(data) // 2, len(data)])
    bases = [1, next(hash_bases())] if weak_base_first else None
    text = np.frombuffer(data, np.uint8)
    order, lcp = sort_suffixes(text, starts, len(data) - starts, group_bounds, bases)
    for start, stop in zip(group_bounds, group_bounds[1:]):
        assert list(order[start:stop]) == sorted(
            range(start, stop), key=lambda i: data[i:]
        )
        assert lcp[stop - 1] == -1
        for a, b, prefix_len in zip(
            order[start:stop], order[start + 1 : stop], lcp[start:]
        ):
            assert data[a:][:prefix_len] == data[b:][:prefix_len]
            assert data[a:][: prefix_len + 1] != data[b:][: prefix_len + 1]


def test_sort_suffixes_raises_on_unresolved_hash_collision():
    data = np.frombuffer(b"abbabaab", np.uint8)
    starts = np.array([0, 4])
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, np.array([4, 4]), np.array([0, 2]), bases=[1])


@pytest.mark.parametrize(
    "window, alphabet", [(2, "abcdefghijklmnopqrstuvwxyzé"), (17, "ab"), (24, "aé")]
)
def test_random_small_alphabet_texts_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    lengths = [rng.randint(0, 10 * window) for _ in range(150)]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    assert_spans_match_brute_force(spark, texts, window, max_group=128)


def test_respects_min_match_length_and_document_boundaries(spark):
    a, b, c = (hashlib.shake_128(seed).hexdigest(200) for seed in (b"a", b"b", b"c"))
    texts = [
        f"é{a}è",
        f"ũ{a}é",
        f"1{b[1:]}2",
        f"3{b[1:]}4",
        c[:200],
        c[200:],
        c,
        *EDGE_CASE_TEXTS,
    ]
    assert [bool(spans) for spans in brute_force_repeated_spans(texts, 400)[:7]] == [
        True
    ] * 2 + [False] * 5
    assert_spans_match_brute_force(spark, texts, 400)


def test_long_and_periodic_texts_match_brute_force(spark):
    long_text = generate_text("long", 60_000)
    periodic = ["z" * 300_000, "y" * 400, "x" * 401, "ab" * 200 + "a"]
    periodic.append("one " * 100 + "two " * 30_000)
    cycles = [
        generate_text(n, 20) + generate_text("cycle", n) * 40 + generate_text(-n, 20)
        for n in (3, 10, 40, 90)
    ]
    overlapping = [long_text + long_text[65_000:67_000], long_text[130_000:140_000]]
    assert_spans_match_brute_force(spark, [*overlapping, *periodic, *cycles], 400)


def test_skewed_groups_from_common_passage_are_split(spark, monkeypatch):
    passage = generate_text("hot", 40)
    max_group_sizes = []
    original_split = repeats._split_crowds

    def split_spy(*args):
        groups_df = original_split(*args)
        max_group_sizes.append(
            max(row[1] for row in groups_df.groupBy("group").count().collect())
        )
        return groups_df

    monkeypatch.setattr(repeats, "_split_crowds", split_spy)
    texts = [
        f"{generate_text(n % 900, 12)} {passage[: 60 + n % 3 * 80]} {generate_text(-n, 9)}"
        for n in range(1200)
    ]
    assert_spans_match_brute_force(
        spark, [*texts, *[passage] * 700], 100, max_group=128
    )
    assert max_group_sizes[0] < 200


def test_removes_text_of_duplicate_rows_and_handles_empty_input(spark):
    duplicate_text = generate_text("twice", 100)
    unique_text = generate_text("once", 100)
    docs_df = make_df(
        spark, [(None, duplicate_text), (None, duplicate_text), (None, unique_text)]
    )
    actual = Counter(
        row["kept_bytes"]
        for row in collect_as_dicts(remove_duplicate_substrings(docs_df))
    )
    assert actual == {b"": 2, unique_text.encode(): 1}
    assert remove_duplicate_substrings(docs_df.limit(0)).count() == 0


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    rows_by_id = collect_by_key(queries.repeated_passages(spark, corpus_dir))
    for doc, spans in zip(
        corpus, brute_force_repeated_spans([doc["text"] for doc in corpus], 400)
    ):
        assert rows_by_id[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remove_spans(doc["text"], spans)).hexdigest(),
        }
