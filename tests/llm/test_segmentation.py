import math
from collections import Counter
from itertools import permutations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterlake.llm import piece_lattice, queries
from meterlake.llm.files import read_vocabulary_file
from meterlake.llm.gumbel_search import search_all
from meterlake.llm.piece_lattice import Vocabulary
from meterlake.llm.segmentation import decode_segmentations, sample_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dicts,
    make_df,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

PIECE_SCORES = {
    "a": -1,
    "b": -1.5,
    "é": -2,
    " ": -1,
    "ab": -2.2,
    "ba": -3,
    "aba": -2.9,
    " é": -2,
}
VOCAB_TOKENS = [*PIECE_SCORES, "?"]
TOY_VOCABULARY = Vocabulary(
    [s.encode() for s in VOCAB_TOKENS],
    dict(enumerate(PIECE_SCORES.values())),
    [],
    len(PIECE_SCORES),
)


def exact_segmentation_probabilities(text: str) -> dict[tuple[str, ...], float]:
    def enumerate_segmentations(suffix: str) -> list[tuple[str, ...]]:
        matches = [piece for piece in PIECE_SCORES if suffix.startswith(piece)]
        return (
            [
                (p, *tail)
                for p in matches
                for tail in enumerate_segmentations(suffix[len(p) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(sum(map(PIECE_SCORES.get, path)))
        for path in enumerate_segmentations(text)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def run_search_trials(text: str, samples: int, trials: int):
    lattice, starts = TOY_VOCABULARY.lattice(pa.array([text] * trials), alpha=1.0)
    return search_all(lattice, starts, range(trials), samples)


def spelled(sample) -> tuple[str, ...]:
    return tuple(VOCAB_TOKENS[piece_id] for piece_id in sample.ids)


@pytest.fixture(params=["together", "singly"])
def either_pace(request, monkeypatch) -> None:
    if request.param == "singly":
        monkeypatch.setattr(piece_lattice, "_VECTOR_STEPS", 1)


def test_exhaustive_sampling_returns_each_segmentation_once_with_exact_probability(
    either_pace,
):
    expected = exact_segmentation_probabilities("ababa é éab")
    for search in run_search_trials("ababa é éab", samples=500, trials=5):
        assert len(search.samples) == len(expected)
        actual = {
            spelled(sample): math.exp(sample.log_prob) for sample in search.samples
        }
        assert actual == pytest.approx(expected)
        scores = [sample.perturbed for sample in search.samples]
        assert scores == sorted(scores, reverse=True)
        assert {search.log_inclusion(sample) for sample in search.samples} == {0.0}


def test_pair_frequencies_match_sampling_without_replacement(either_pace):
    probs = exact_segmentation_probabilities("aba é")
    trials = 20_000
    pair_counts = Counter(
        tuple(map(spelled, search.samples))
        for search in run_search_trials("aba é", 2, trials)
    )
    for first, second in permutations(probs, 2):
        expected = trials * probs[first] * probs[second] / (1 - probs[first])
        assert (
            abs(pair_counts.pop((first, second), 0) - expected)
            < 4.5 * math.sqrt(expected) + 1
        )
    assert not pair_counts


def test_long_text_without_spaces_is_sampled_without_forced_boundaries():
    text = "ab" * 5_000
    log_totals = np.zeros(len(text) + 1)
    for pos in reversed(range(len(text))):
        matches = [piece for piece in PIECE_SCORES if text.startswith(piece, pos)]
        log_totals[pos] = np.logaddexp.reduce(
            [PIECE_SCORES[p] + log_totals[pos + len(p)] for p in matches]
        )
    samples = [
        sample for search in run_search_trials(text, 2, 30) for sample in search.samples
    ]
    for sample in samples:
        score = sum(map(PIECE_SCORES.get, spelled(sample)))
        assert "".join(spelled(sample)) == text
        assert sample.log_prob == pytest.approx(score - log_totals[0], abs=1e-6)
    end_offsets = (
        set(np.cumsum([len(piece) for piece in spelled(sample)])) for sample in samples
    )
    assert set.intersection(*end_offsets) == {len(text)}


def test_inclusion_probabilities_give_unbiased_estimates():
    expected_length = sum(
        len(path) * prob
        for path, prob in exact_segmentation_probabilities("ababa é").items()
    )
    estimates = [
        sum(
            len(s.ids) * math.exp(s.log_prob - search.log_inclusion(s))
            for s in search.samples
        )
        for search in run_search_trials("ababa é", samples=4, trials=5_000)
    ]
    assert fmean(estimates) == pytest.approx(expected_length, rel=0.03)


def test_oov_character_maps_to_one_unknown_piece_without_byte_fallback():
    assert [spelled(s) for s in run_search_trials("a😀b", 3, 1)[0].samples] == [
        ("a", "?", "b")
    ]


def test_decoding_matches_sentencepiece_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "<s> </s> <0x41>", "   indented    code"]
    texts += ["x" * 1_000_000, "\N{EM DASH}" * 5_000, generate_text("long", 200_000)]
    encoded_df = sample_segmentations(
        with_clashing_columns(create_docs_df(spark, texts)), samples=3
    )
    processor = SentencePieceProcessor(
        model_proto=read_vocabulary_file(None, "piece_bpe_32k.model")
    )
    rows = collect_as_dicts(decode_segmentations(encoded_df))
    for row in rows:
        assert (
            row["text"] == processor.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        )
        assert row["restores_text"] and row["log_inclusion"] <= 0
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == len(rows)
    counts = Counter(row["doc_id"] for row in rows)
    assert (counts[0], counts[1], counts[len(texts) - 1]) == (1, 1, 3)


def test_sampling_is_deterministic_per_key_regardless_of_partitioning(spark):
    text = generate_text("keyed", 80)
    docs_df = make_df(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (3, generate_text("other", 90)),
        ],
    )

    def collect_samples(df, **options) -> Counter:
        encoded_df = sample_segmentations(df, **options)
        return Counter(
            encoded_df.withColumn("ids", F.col("ids").cast("string")).collect()
        )

    baseline = collect_samples(docs_df.coalesce(1))
    assert baseline == collect_samples(
        docs_df.repartition(4)
    ) and not baseline & collect_samples(docs_df, seed=1)
    assert sorted(baseline.values()) == [1] * 6 + [2] * 2
    assert len({row.ids for row in baseline}) == 8
    assert not collect_samples(docs_df.limit(0))


def test_decodes_edge_case_ids(spark):
    rows = [(None,), ([],), ([1, None, 264, 2],), ([3 + 0xC3],)]
    decoded_df = decode_segmentations(make_df(spark, rows, "ids ARRAY<INT>"))
    assert [row.text for row in decoded_df.collect()] == [None, "", "a", "�"]


def test_sample_corpus_round_trips(spark, corpus_dir, corpus):
    rows = collect_as_dicts(
        queries.sampled_segmentations(spark, corpus_dir).drop("ids")
    )
    assert {row["doc_id"] for row in rows} == {doc["doc_id"] for doc in corpus}
    assert all(row["restores_text"] for row in rows)
