from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import queries
from meterlake.llm.quality import (
    QualityRules,
    _compute_quality_metrics,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_as_dicts,
    make_df,
    lines,
    create_docs_df,
    generate_text,
    untouched,
    with_clashing_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))

    def find_dup_ngram_positions(n: int) -> set[int]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_dup_ngram_positions(3)),
        "dup_line_coverage": dup_line_chars / max(word_chars, 1),
        **{
            f"dup_{n}gram_coverage": sum(
                len(words[i]) for i in find_dup_ngram_positions(n)
            )
            / max(word_chars, 1)
            for n in (3, 5, 7, 10)
        },
    }


_TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "é# ", "bb\n", "\n", "\t", "a a a a a a ", "x", "\xa0"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(_TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_quality_metrics_match_reference(texts):
    metrics = _compute_quality_metrics(pa.array(texts, pa.string()), QualityRules())
    for i, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert {name: metrics[name][i] for name in expected} == pytest.approx(expected)


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 200_000), "again " * 100_000]
    rows_by_id = collect_by_key(
        evaluate_quality(with_clashing_columns(create_docs_df(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert {name: rows_by_id[doc_id][name] for name in expected} == pytest.approx(
            expected
        )
        assert rows_by_id[doc_id]["kept"] == (doc_id == len(EDGE_CASE_TEXTS))
        assert untouched(rows_by_id[doc_id], but=["kept"])


def test_each_quality_rule_rejects_violating_documents(spark):
    passage = generate_text("passage", 23)
    texts = {
        "clean": "\n".join(["Site menu", *lines("clean", 12), "Site menu"]),
        "short": generate_text("short", 49),
        "just long enough": generate_text("short", 50),
        "long n-grams": f"{passage} {generate_text('between', 54)} {passage}",
        "lines": "\n".join(
            [generate_text("body", 60), *(f"{n}\n{'long' * 20}" for n in range(5))]
        ),
        "symbols": generate_text("symbols", 60).replace(" ", " | "),
    }
    rows_by_id = collect_by_key(
        evaluate_quality(make_df(spark, texts.items(), "doc_id STRING, text STRING"))
    )
    assert {name for name in texts if rows_by_id[name]["kept"]} == {
        "clean",
        "just long enough",
    }
    assert {name for name in texts if rows_by_id[name]["base_failed"]} == {"short"}


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    docs_df = with_clashing_columns(
        make_df(spark, [(None, generate_text(1, 60))] * 2 + [(1, None)])
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and [untouched(row) for row in collect_as_dicts(filtered_df)] == [True] * 2
    )
    assert drop_low_quality(docs_df.limit(0)).count() == 0


def test_quality_verdicts_match_labels(spark, corpus_dir):
    rows_by_id = collect_by_key(queries.quality_verdicts(spark, corpus_dir))
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").drop_null().to_pylist()
    labeled_rows = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row["kept"] == bool(quality)
        for row, quality in labeled_rows
        if row["n_words"] >= 50
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0
