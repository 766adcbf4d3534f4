"""Tests for secret scanning. All credentials and digests in this file are synthetic."""

import base64
import hashlib
import random
import string
import uuid

import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.files import read_vocabulary_file
from meterlake.llm.secret_scan import (
    TokenEfficiencyConfig,
    find_secrets,
    load_encoding,
    redact,
    find_secret_spans,
)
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

RANDOM_KEY = "q7Zx0LpW3vKb9RfT2mYc8HdN5sJg"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def found_in():
    encoding = load_encoding(read_vocabulary_file(None, "byte_bpe_50k.tiktoken"))

    def scan_text(text: str) -> list[tuple[str, str]]:
        spans = find_secret_spans(text, encoding, TokenEfficiencyConfig())
        return [(kind, text[start:end]) for kind, start, end in spans]

    return scan_text


@pytest.mark.parametrize(
    "text, expected",
    [
        ('"Api_Key" : "abc.def"', [("assign", "abc.def")]),
        ("password=short and passwd:longer", [("assign", "longer")]),
        ("secret=token:abcdefgh", []),
        ("ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]}", [("access", ACCESS_KEY)]),
        (f"token={ACCESS_KEY}", [("assign", ACCESS_KEY), ("access", ACCESS_KEY)]),
        (
            f"token='{'ab' * 12}' {'a' * 23}",
            [("assign", "ab" * 12), ("hex", "ab" * 12)],
        ),
    ],
)
def test_detects_secret_patterns(found_in, text, expected):
    assert [span for span in found_in(text) if span[0] != "random"] == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_strings(found_in, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    assert sum(found_in(f"use {key} here") == [("random", key)] for key in keys) >= 485


@pytest.mark.parametrize(
    "alphabet, length, least",
    [
        (string.ascii_lowercase, 32, 400),
        (string.ascii_lowercase, 64, 400),
        (string.ascii_uppercase, 32, 450),
        (string.ascii_letters + string.digits, 16, 485),
        (string.ascii_letters + string.digits, 19, 485),
    ],
)
def test_detects_single_case_and_short_keys(found_in, alphabet, length, least):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert (
        sum(found_in(f"use {key} here") == [("random", key)] for key in keys) >= least
    )


def test_long_words_are_not_flagged_as_random(found_in):
    # The last word is synthetic: it is pronounceable but has a low characters-per-token ratio.
    words = "internationalization Geschichtsschreibung RECHTSSCHUTZVERSICHERUNG einpfauaueinchpf"
    assert found_in(words) == []


def test_digests_and_identifiers_are_not_flagged_as_random(found_in):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "HTTP_MAX_CONNECTIONS_PER_HOST",
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "2023-05-31T235959Z-0001-0002",
        "-" * 80,
    ]
    for i in range(100):
        digest = hashlib.sha256(bytes([i]))
        non_secrets += [
            digest.hexdigest().upper(),
            f"objects/{digest.hexdigest()[:40]}",
            f"sha256-{base64.b64encode(digest.digest()).decode()}",
            f"sha1:{base64.b32encode(digest.digest()[:20]).decode()}",
            str(uuid.UUID(bytes=digest.digest()[:16])),
        ]
    assert [
        text for text in non_secrets if "random" in dict(found_in(f"see {text}."))
    ] == []


def test_handles_edge_cases_and_reports_code_point_offsets(spark):
    prefix = "😀é " + generate_text("long", 300_000)
    texts = [*EDGE_CASE_TEXTS, f"{prefix} {RANDOM_KEY}"]
    docs_df = with_clashing_columns(create_docs_df(spark, texts))
    rows_by_id = collect_by_key(find_secrets(docs_df))
    assert all(untouched(row, but=["secrets"]) for row in rows_by_id.values())
    span = {"kind": "random", "start": len(prefix) + 1, "end": len(texts[-1])}
    assert [rows_by_id[n]["secrets"] for n in range(len(texts))] == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [[span]]
    assert find_secrets(docs_df.limit(0)).count() == 0


def test_redacts_overlapping_spans_once_in_duplicate_rows(spark):
    text = f"é token=x{'ab' * 12}y, {RANDOM_KEY}!"
    scanned_df = find_secrets(
        make_df(spark, [(None, text), (None, text), (1, None), (2, "plain")])
    )
    redacted_df = scanned_df.select(redact(F.col("text"), F.col("secrets"), "#"))
    assert [row[0] for row in redacted_df.collect()] == ["é token=#, #!"] * 2 + [
        None,
        "plain",
    ]


def test_report_has_no_false_positives_on_prose(spark, corpus_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    for row in collect_as_dicts(queries.secret_findings(spark, corpus_dir)):
        assert row["n_random"] == 0
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert bool(row["spans"]) == ("=" in (texts[row["doc_id"]] or ""))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        '😀é "Api_Key" : "abc.def"': "assign:4:23",
        "password=short and passwd:longer": "assign:19:32",
        f"token={ACCESS_KEY}": "assign:0:26,access:6:26",
        f"{'b' * 23}apikey={'c' * 24}": "hex:0:24,assign:23:54,hex:30:54",
        None: "",
    }
    create_docs_df(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_key(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert (
            rows_by_id[doc_id]["base_sha256"]
            == hashlib.sha256(spans.encode()).hexdigest()
        )
        reported_spans = rows_by_id[doc_id]["spans"].split(",")
        assert [
            span for span in reported_spans if not span.startswith("random")
        ] == spans.split(",")
