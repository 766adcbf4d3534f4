"""WARC read and write tests. All pages, forged records and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from meterlake.llm.warc import page_key, read_warc, write_warc
from meterlake.llm.warc_format import serialize_record
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dicts,
    make_df,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "page_id LONG, url STRING, html STRING"
FORGED_RECORD = serialize_record({"WARC-Type": "forged"}, b"not a page", compress=False)


def keyed(records_df):
    key_columns = {
        "key": page_key(F.col("record_id")),
        "original": page_key(F.col("refers_to")),
    }
    return records_df.withColumns(key_columns)


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    unterminated_record = "WARC/1.1\r\nContent-Length: 2\r\n\r\nxx"
    payloads = [
        FORGED_RECORD.decode() * 12,
        "WARC/1.1\r\n" * 30,
        "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
        f"\r\n\r\n{unterminated_record}",
        "plain",
    ]
    pages_df = make_df(
        spark,
        [(n, f"http://example.com/{n}", x) for n, x in enumerate(payloads)],
        SCHEMA,
    )
    write_warc(pages_df.coalesce(1), str(tmp_path), compress=False)
    records_df = keyed(read_warc(spark, str(tmp_path), split_bytes))
    actual = row_multiset(records_df.select("key", F.col("payload").cast("string")))
    assert actual == Counter((str(n), html) for n, html in enumerate(payloads))


def test_reads_external_archives_with_uncompressed_gzip_members_and_folded_headers(
    spark, tmp_path
):
    inner = gzip.compress(FORGED_RECORD) * 5
    outer = serialize_record(
        {"warc-type": "resource", "Note": "two\r\n\tlines"}, inner, compress=False
    )
    uncompressed_member = gzip.compress(outer, compresslevel=0)
    assert inner in uncompressed_member
    (tmp_path / "nested.warc.gz").write_bytes(
        uncompressed_member + gzip.compress(outer * 2) + uncompressed_member
    )
    (tmp_path / "empty.warc").touch()
    records = collect_as_dicts(read_warc(spark, str(tmp_path), split_bytes=400))
    actual = [
        (r["record_type"], r["payload"], dict(r["warc_fields"])["note"])
        for r in records
    ]
    assert actual == [("resource", inner, "two lines")] * 4


@pytest.mark.parametrize(
    "damaged",
    [
        FORGED_RECORD * 3 + FORGED_RECORD[:-6],
        FORGED_RECORD + b"junk" + FORGED_RECORD,
        b"junk",
    ],
)
def test_corrupt_archive_raises_on_read(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(
            spark, str(tmp_path), split_bytes=2 * len(FORGED_RECORD) - 5
        ).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "a folder 100%")
    pages = [
        (n, None, html)
        for n, html in enumerate([*EDGE_CASE_TEXTS[1:], generate_text("long", 500_000)])
    ]
    pages += [(-5, "http://é/a b\r\nWARC-Type: x", "twice")] * 2
    pages += [
        (None, "", "twice"),
        (-5, "", "same key"),
        (99, "", None),
        (None, "", "no key"),
    ]
    archives_df = write_warc(
        with_clashing_columns(make_df(spark, pages, SCHEMA)), output_dir
    )
    assert sum(row["records"] for row in collect_as_dicts(archives_df)) == len(pages)
    records_df = keyed(read_warc(spark, output_dir, split_bytes=1 << 20))

    def build_expected_row(key, html):
        payload = (html or "").encode()
        original_key = {(None, "twice"): "-5", (99, None): "0"}.get((key, html))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_key else ("response", payload)
        )
        return (
            None if key is None else str(key),
            record_type,
            original_key,
            len(payload),
            digest,
            stored_payload,
        )

    columns = (
        "key",
        "record_type",
        "original",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert row_multiset(records_df.select(*columns)) == Counter(
        build_expected_row(key, html) for key, _, html in pages
    )
    uris = {row[0] for row in records_df.select("target_uri").collect()}
    assert uris == {"about:blank", "http://%C3%A9/a%20b%0D%0AWARC-Type:%20x"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark, [(n, "", html) for n, html in enumerate(["é", "é", "a", "a"])], SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=2)
    original_keys = dict(
        keyed(read_warc(spark, str(tmp_path))).select("key", "original").collect()
    )
    assert original_keys == {"0": None, "1": "0", "2": None, "3": None}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(make_df(spark, [], SCHEMA), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
