from statistics import fmean

import pytest
from pyspark.sql import functions as F

from meterlake.llm.fingerprints import Fingerprinter, add_fingerprints, as_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_df,
    create_docs_df,
    generate_text,
    uses_python_udf,
    untouched,
    with_clashing_columns,
    split_words,
)


def jaccard_similarity(left: str, right: str) -> float:
    a, b = (
        set(zip(*(split_words(text.lower())[n:] for n in range(5))))
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> list[float]:
    fingerprints = (fingerprinter.fingerprint(F.col(name)) for name in "ab")
    similarity_df = make_df(spark, pairs, "a STRING, b STRING").select(
        fingerprinter.likeness(*fingerprints)
    )
    return [row[0] for row in similarity_df.collect()]


@pytest.mark.parametrize(
    "words, bits", [(6, 4), (40, 4), (2000, 4), (300, 1), (300, 32)]
)
def test_similarity_estimates_are_unbiased_at_any_bin_occupancy(spark, words, bits):
    pairs = [
        tuple(
            f"{generate_text(n, words)} {generate_text((n, side), words // 3)}"
            for side in "ab"
        )
        for n in range(150)
    ]
    estimates = estimate_similarities(spark, pairs, Fingerprinter(bits=bits))
    errors = [
        estimate - jaccard_similarity(*pair) for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(fmean(errors)) < 0.015 and fmean(map(abs, errors)) < 0.055


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    words = split_words(generate_text("bins", 300).lower())
    shingles_df = make_df(spark, zip(words, words[1:]), "a STRING, b STRING")
    min_hash_by_bin = {}
    for (value,) in sorted(
        shingles_df.select(F.xxhash64(F.lit(0), "a", "b")).collect()
    ):
        min_hash_by_bin.setdefault((value >> 56) + 128, f"{value & 0xFFFFFFFF:08x}")
    fingerprint = Fingerprinter(shingle_words=2, bits=32).fingerprint(
        F.lit(" ".join(words))
    )
    hex_digits = spark.range(1).select(as_hex(fingerprint)).first()[0]
    bin_values = [hex_digits[i : i + 8] for i in range(0, len(hex_digits), 8)]
    assert len(min_hash_by_bin) < len(bin_values) == 256
    assert all(
        bin_values[bin_index] == value for bin_index, value in min_hash_by_bin.items()
    )
    assert len(set(bin_values)) == 256


def test_similarity_of_equivalent_dissimilar_and_empty_texts(spark):
    text = generate_text("same", 30)
    equivalent = [
        (text, text.upper().replace(" ", "\n ")),
        (None, " "),
        ("one two", "One  two"),
    ]
    dissimilar = [
        (text, generate_text("other", 30)),
        (text, None),
        ("one two", "two one"),
        ("one", ""),
    ]
    estimates = estimate_similarities(spark, equivalent + dissimilar)
    assert estimates[:3] == [1.0] * 3 and max(estimates[3:]) < 0.1


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, [(f"word{n}", f"other{n}") for n in range(200)]
            )
        )
        < 0.15
    )


def test_fingerprints_handle_edge_cases_and_do_not_truncate_long_text(spark):
    long_text = "again " * 200_000
    docs_df = with_clashing_columns(
        create_docs_df(
            spark,
            [
                long_text,
                long_text,
                long_text + generate_text("end", 50),
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    fingerprinted_df = add_fingerprints(docs_df.repartition(3))
    rows_by_id = collect_by_key(fingerprinted_df)
    assert not uses_python_udf(fingerprinted_df)
    assert {len(row["fingerprint"]) for row in rows_by_id.values()} == {16}
    assert all(untouched(row, but=["fingerprint"]) for row in rows_by_id.values())
    assert (
        rows_by_id[0]["fingerprint"]
        == rows_by_id[1]["fingerprint"]
        != rows_by_id[2]["fingerprint"]
    )
    assert add_fingerprints(docs_df.limit(0)).count() == 0
