from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from meterlake.llm import line_chunks, queries
from meterlake.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_as_dicts,
    make_df,
    lines,
    create_docs_df,
    uses_python_udf,
    untouched,
    with_clashing_columns,
    split_words,
)

PASSAGE = lines("passage", 30)


def collect_chunks(
    docs_df, chunking=ChunkingConfig()
) -> dict[int, list[list[str]] | None]:
    return dict(docs_df.select("doc_id", chunking.chunks(F.col("text"))).collect())


def reference_deduplicate(docs_df) -> dict[int, str | None]:
    first_seen, texts = {}, {}
    for doc_id, chunks in sorted(collect_chunks(docs_df).items()):
        doc_lines, spans, removed = [], set(), set()
        for chunk in chunks or []:
            if sum(bool(split_words(line)) for line in chunk) >= 2:
                spans.add((len(doc_lines), len(doc_lines) + len(chunk) - 1))
            doc_lines += chunk
        spans.update(
            pairwise(i for i, line in enumerate(doc_lines) if split_words(line))
        )
        for start, end in sorted(spans):
            first_id, first_end = first_seen.setdefault(
                tuple(doc_lines[start : end + 1]), (doc_id, end)
            )
            if first_id != doc_id or start > first_end:
                removed.update(range(start, end + 1))
        texts[doc_id] = chunks and "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
    return texts


def collect_texts(df) -> dict[int, str | None]:
    return dict(df.select("doc_id", "text").collect())


def make_shifted_copies() -> list[str]:
    return [
        "\n".join([*lines(("a", n), n), *PASSAGE, *lines(("b", n), 9 - n)])
        for n in range(9)
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(window=1), ChunkingConfig(3, radius=2)],
)
def test_chunks_reconstruct_text_and_meet_min_length(spark, chunking):
    texts = [*EDGE_CASE_TEXTS[1:], *make_shifted_copies(), "same\n" * 50]
    for doc_id, chunks in collect_chunks(
        create_docs_df(spark, texts), chunking
    ).items():
        assert "\n".join(line for chunk in chunks for line in chunk) == texts[doc_id]
        assert len(chunks) == 1 or min(map(len, chunks)) > chunking.radius


def test_removes_only_duplicate_passage_at_any_offset(spark):
    texts = make_shifted_copies()
    result_df = remove_repeated_chunks(create_docs_df(spark, texts))
    rows_by_id = collect_by_key(result_df)
    assert not uses_python_udf(result_df) and rows_by_id[0]["text"] == texts[0]
    for doc_id in range(1, len(texts)):
        removed = set(texts[doc_id].split("\n")) - set(
            rows_by_id[doc_id]["text"].split("\n")
        )
        assert (
            removed <= set(PASSAGE)
            and len(removed) == rows_by_id[doc_id]["n_removed_lines"] >= 20
        )


@pytest.mark.parametrize(
    "chunking, step",
    [
        (ChunkingConfig(), 2),
        (ChunkingConfig(1), 2),
        (ChunkingConfig(3, radius=2), 3),
        (ChunkingConfig(min_lines=4), 4),
    ],
)
def test_repeated_line_run_is_truncated_in_first_doc_and_removed_from_others(
    spark, chunking, step
):
    def make_text_with_run(seed: str, copies: int) -> str:
        return "\n".join(
            [*lines((seed, 0), len(seed)), *["same"] * copies, *lines((seed, 1), 4)]
        )

    docs_df = create_docs_df(
        spark, [make_text_with_run("first", 180), make_text_with_run("second", 48)]
    )
    actual = collect_texts(remove_repeated_chunks(docs_df, chunking))
    assert actual == {
        0: make_text_with_run("first", chunking.min_lines),
        1: make_text_with_run("second", 0),
    }
    run_chunks = [
        chunk for chunk in collect_chunks(docs_df, chunking)[0] if "same" in chunk
    ]
    assert run_chunks == [["same"] * step] * (180 // step)


def test_removes_short_duplicate_passages_but_keeps_single_lines(spark):
    passages = [lines(("short", n), n) for n in range(1, 8)] + [
        ["above", "", " ", "below"]
    ]
    texts, expected = [], []
    for passage in passages:
        for copy in range(12):
            before = lines(("a", len(texts)), copy % 4)
            after = lines(("b", len(texts)), copy % 3)
            texts.append("\n".join(before + passage + after))
            expected.append(
                "\n".join(before + after) if copy and len(passage) > 1 else texts[-1]
            )
    assert collect_texts(remove_repeated_chunks(create_docs_df(spark, texts))) == dict(
        enumerate(expected)
    )


def test_removes_run_boundary_lines_and_reports_only_fully_removed_chunks(spark):
    texts = ["\n".join(["same"] * 7), "\n".join(["head", *["same"] * 7, "foot"])]
    rows_by_id = collect_by_key(remove_repeated_chunks(create_docs_df(spark, texts)))
    assert tuple(rows_by_id[0].values()) == (0, "same\nsame", [1, 2], 5)
    assert tuple(rows_by_id[1].values()) == (1, "head\nfoot", [1], 7)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda chunk: F.length(chunk) * 0)
    docs_df = create_docs_df(spark, make_shifted_copies())
    assert collect_texts(remove_repeated_chunks(docs_df)) == reference_deduplicate(
        docs_df
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join(lines("long", 20_000, 3) * 2)
    docs_df = create_docs_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text])
    result_df = remove_repeated_chunks(with_clashing_columns(docs_df))
    assert collect_texts(result_df) == reference_deduplicate(docs_df)
    assert all(
        untouched(row, but=["removed_chunks"]) for row in collect_as_dicts(result_df)
    )
    assert remove_repeated_chunks(docs_df.limit(0)).count() == 0


def test_duplicate_rows_count_as_one_document_and_null_keys_sort_last(spark):
    text = "\n".join(PASSAGE)
    result_df = remove_repeated_chunks(
        make_df(spark, [(None, text), (7, text), (7, text), (8, text)])
    )
    actual = sorted(result_df.select("doc_id", "text").collect(), key=str)
    assert actual == [(7, text), (7, text), (8, ""), (None, "")]


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = reference_deduplicate(queries.read_documents(spark, corpus_dir))
    assert collect_texts(queries.deduplicated_lines(spark, corpus_dir)) == expected
