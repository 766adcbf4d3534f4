import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import perfect_hash, queries
from meterlake.llm.files import read_vocabulary_file
from meterlake.llm.token_store import TokenStore, write_tokens
from meterlake.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_as_dicts,
    make_df,
    generate_text,
    with_clashing_columns,
)

_TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r'.,é\xa0\x85 \x1c日😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@cache
def library(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary_file(None, name))


def ids_of(text: str | None, *name: str) -> list[int]:
    return library(*name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_vocabulary_file(None, "byte_bpe_50k.json"))


@settings(deadline=None, max_examples=1000)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 64, 5_000])
def test_perfect_hash_is_minimal_and_collision_free(keys):
    hashes = np.random.default_rng(keys).integers(
        2**64, size=(keys, 2), dtype=np.uint64
    )
    pilots = perfect_hash.find_pilots(hashes)[
        perfect_hash.compute_buckets(hashes, keys)
    ]
    assert sorted(perfect_hash.compute_slots(hashes, pilots, keys)) == list(range(keys))


def test_shards_store_raw_ids_in_key_order_and_every_key_is_indexed(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 150_000),
        *(generate_text(n, 20) for n in range(200)),
    ]
    docs = {i * 7 - 30: text for i, text in enumerate(texts)}
    docs_df = with_clashing_columns(make_df(spark, reversed(docs.items())))
    write_tokens(docs_df, str(tmp_path), keys_per_part=3)
    store = TokenStore.open(spark, str(tmp_path))
    raw_ids = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(tmp_path.glob("shard-*"))]
    )
    assert raw_ids.tolist() == [
        token for text in docs.values() for token in (*ids_of(text), 0)
    ]
    assert all(
        store.get(key).tolist() == [*ids_of(text), 0] for key, text in docs.items()
    )
    assert all(store.get(key + 1) is None for key in docs) and store.get(-30, 1) is None
    lookup_keys_df = make_df(
        spark, [(key, 0) for key in range(-30, 12)], "key LONG, occurrence LONG"
    )
    assert sorted(collect_by_key(store.read(lookup_keys_df), "key")) == list(
        range(-30, 12, 7)
    )


def test_stores_null_and_duplicate_keys(spark, tmp_path):
    rows = [
        ("b", "twice"),
        (None, "no key"),
        ("b", "twice"),
        ("b", "other"),
        ("", "a"),
        (None, ""),
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs_df = make_df(spark, rows, "doc_id STRING, text STRING")
    store = write_tokens(docs_df, str(tmp_path), end_id=49407, tokenizer_path=path)
    stored_rows = sorted(
        collect_as_dicts(store.read(store.keys(spark))), key=lambda row: row["start"]
    )
    lookup_keys = [(row["key"], row["occurrence"]) for row in stored_rows]
    assert lookup_keys == [("", 0), ("b", 0), ("b", 1), ("b", 2), (None, 0), (None, 1)]
    stored_ids = sorted(
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows
    )
    assert stored_ids == sorted(
        [*ids_of(text, "word_bpe_49k.json"), 49407] for _, text in rows
    )
    assert (
        sorted(store.get(*lookup_key).tolist() for lookup_key in lookup_keys)
        == stored_ids
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_tokens(make_df(spark, []), str(tmp_path))
    assert store.read(store.keys(spark)).count() == 0 and store.get(1) is None


def test_sample_corpus_tokens_match_reference_tokenizer(spark, corpus_dir, corpus):
    actual = collect_by_key(queries.stored_tokens(spark, corpus_dir))
    start = 0
    for doc in sorted(corpus, key=lambda doc: doc["doc_id"]):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        expected = (doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        assert tuple(actual.pop(doc["doc_id"]).values()) == expected
        start += len(ids)
    assert not actual
