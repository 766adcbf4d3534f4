from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm.queries import DOCUMENT_SCHEMA
from meterlake.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dicts,
    make_df,
    lines,
    generate_text,
    untouched,
    with_clashing_columns,
)


def run_pipeline_stages(spark, docs_df) -> list[list[dict]]:
    stage_outputs, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(collect_as_dicts(docs_df))
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(spark):
    shared_lines = lines("shared", 30)
    single_line = generate_text("single", 300)
    texts = {
        1: "\n".join(shared_lines),
        2: "\n".join(shared_lines),
        3: "\n".join(lines("own", 30) + shared_lines),
        4: single_line,
        5: f"{single_line} and more",
        6: "spam " * 100,
        None: generate_text("long", 100_000),
        **{100 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(make_df(spark, [*rows, rows[3]], DOCUMENT_SCHEMA))
    *stage_outputs, encoded = run_pipeline_stages(spark, docs_df)
    filtered, chunked, deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([1, 2, 3, 4, 4, 5, None])
    assert chunked == Counter([1, 3, 4, 4, 5, None])
    assert deduped == Counter([1, 3, 4, None])
    assert set(mixed) == set(deduped) and set(mixed.values()) <= {1, 2}
    assert Counter(row["doc_id"] for row in encoded) == mixed + mixed
    assert all(row["restores_text"] for row in encoded)
    for row in stage_outputs[-1]:
        assert untouched(row) and row["n_chars"] == len(row["text"])
        assert (row["text"] == texts[row["doc_id"]]) == (row["doc_id"] != 3)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_support_column_pruning_on_wide_table(spark):
    extra_columns = {f"extra_{i}": F.create_map(F.lit(i), "lang") for i in range(60)}
    narrow_df = make_df(
        spark, [(1, generate_text("wide", 60), "en", "web", 0)], DOCUMENT_SCHEMA
    )
    wide_df = materialize(narrow_df.withColumns(extra_columns))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, wide_df, "unused").drop("extra_0").first().extra_59 == {
            59: "en"
        }
