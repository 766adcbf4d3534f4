"""Write web pages to WARC archives, and read archives in parallel without an index.

A task that starts mid-file cannot distinguish a real record from payload bytes that resemble one.
Each task therefore reports all candidate records in its split, along with the offset at which each
one's successor would start. The real records are those reachable from offset 0 through these links.
Pointer jumping finds them in a logarithmic number of steps, using NumPy within a split and joins
across splits.
"""

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm import arrays
from meterlake.llm.files import create_empty_folder, open_file, publish_file
from meterlake.llm.rows import quoted_col, text_or_empty
from meterlake.llm.warc_format import (
    ArchiveSplit,
    Record,
    header,
    parse_header_fields,
    serialize_record,
)
from meterlake.session import materialize

SPLIT_BYTES = 8 << 20

_RECORD_URN = "urn:meterlake:page"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
_SPLITS_PER_TASK = 16
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_OFFSETS_TYPE = pa.list_(pa.int64())
_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_LINK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "warc_fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to a new `folder`; return each file's path, record count and size.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    `key` (nulls last) is stored as a response record, and the others as revisit records that refer
    to it. Rows with the same key and payload produce duplicate records. Null HTML becomes an empty
    payload, a null URL becomes about:blank, and invalid URI characters are percent-encoded. Pages
    are never truncated, other columns are ignored, and empty input produces no files.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    records_df = pages.select(
        quoted_col(key).alias("key"),
        quoted_col(url).cast("binary").alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("sha256", F.sha2("payload", 256))
    records_df = records_df.withColumn(
        "record_id", _record_id(F.col("key"), F.col("sha256"))
    )
    revisits_df = _find_revisits(
        records_df.where(F.length("payload") >= min_revisit_bytes)
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=folder, date=date, compress=compress
    )
    return materialize(
        records_df.join(revisits_df, "record_id", "left")
        .select("record_id", "url", "payload", "refers_to", "refers_to_url")
        .mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the .warc and .warc.gz files in `folder`, returning one row per record.

    `payload` is the record's HTTP body, or the whole block for a non-HTTP record. `payload_bytes`
    and `payload_digest` (Base32 SHA-1) are computed from it. A revisit record has no payload and
    reports the size and digest of the original. A file with a broken record chain fails the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    files = files.load(folder).select("path", "length").where("length > 0")
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    num_splits, max_splits_per_file = (
        n or 0
        for n in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        num_splits // _SPLITS_PER_TASK, min(num_splits, 2 * parallelism), 1
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    links_df = materialize(
        files.withColumn("start", F.explode(split_starts))
        .select(
            "path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        )
        .repartition(num_partitions)
        .mapInArrow(_find_links, from_arrow_schema(_LINK_SCHEMA))
    )
    entries_df = _reachable_entries(links_df, max_splits_per_file).select(
        "path", "entry", (F.col("entry") - F.col("entry") % split_bytes).alias("start")
    )
    return (
        links_df.drop("exits")
        .join(entries_df, ["path", "start"])
        .repartition(num_partitions)
        .mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))
    )


def page_key(record_id: Column) -> Column:
    """Extract the page key as a string from a `record_id` generated by `write_warc`."""
    encoded_key = F.regexp_extract(record_id, f"^<{_RECORD_URN}:[0-9a-f]+(:.*)>$", 1)
    return F.url_decode(F.substr(F.nullif(encoded_key, F.lit("")), F.lit(2)))


def _record_id(key: Column, sha256: Column) -> Column:
    parts = (
        F.lit(_RECORD_URN),
        F.substring(sha256, 1, 32),
        F.url_encode(key.cast("string")),
    )
    return F.concat(F.lit("<"), F.concat_ws(":", *parts), F.lit(">"))


def _find_revisits(records_df: DataFrame) -> DataFrame:
    """Map each record_id with a duplicate payload to the id and URL of the original record."""
    pages_df = materialize(records_df.select("key", "url", "sha256", "record_id"))
    first_record = F.min(
        F.struct(F.col("key").isNull().alias("unkeyed"), "key", "record_id", "url")
    )
    originals_df = materialize(
        pages_df.groupBy("sha256")
        .agg(first_record.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(
            "sha256",
            F.col("first.record_id").alias("refers_to"),
            F.col("first.url").alias("refers_to_url"),
        )
    )
    return materialize(
        pages_df.join(originals_df, "sha256")
        .where("record_id != refers_to")
        .select("record_id", "refers_to", "refers_to_url")
        .distinct()
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    path = (
        f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
    )
    num_records = num_bytes = 0
    with publish_file(path) as file:
        for page in chain([first_page], pages):
            num_records += 1
            num_bytes += file.write(
                serialize_record(*_build_page_record(page, date), compress)
            )
    yield pa.RecordBatch.from_pylist(
        [{"path": path, "records": num_records, "bytes": num_bytes}], _ARCHIVE_SCHEMA
    )


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not page["refers_to"]:
        return fields, http_header + payload
    fields["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    fields["WARC-Refers-To"] = page["refers_to"]
    fields["WARC-Refers-To-Target-URI"] = _encode_uri(page["refers_to_url"])
    fields["WARC-Refers-To-Date"] = date
    return fields, http_header


def _encode_uri(url: bytes | None) -> str:
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _follow_offset_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Follow successor links within one split using pointer jumping.

    Returns the index of the last candidate in each candidate's chain, and a mask of the candidates
    reachable from `entry_offset`.
    """
    indices = np.arange(len(offsets))
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(offsets[next_indices] == successors, next_indices, indices)
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return pointers, is_reachable


def _find_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate record offsets, successor offsets and chain exit offsets."""
    for split in _iter_rows(batches):
        with open_file(split["path"]) as file:
            candidates = list(
                ArchiveSplit(file, split["start"], split["end"]).candidates()
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
        tail_indices, _ = _follow_offset_chains(offsets, successors, split["start"])
        links = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([{**split, **links}], _LINK_SCHEMA)


def _reachable_entries(links_df: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Return (path, entry) rows with the offset where the real record chain enters each split.

    The graph nodes are the start of each file and every offset at which a chain exits a split. A
    node with no candidate record is kept with a null target, so that the task reading from it
    reports the corruption. Splits that the chain skips produce no row.
    """
    candidates_df = links_df.select(
        "path", "end", F.inline(F.arrays_zip("offsets", "exits"))
    )
    exit_edges_df = candidates_df.where("exits >= end").select(
        "path", F.col("offsets").alias("entry"), F.col("exits").alias("target")
    )
    file_sizes_df = links_df.groupBy("path").agg(F.max("end").alias("size"))
    nodes_df = materialize(
        exit_edges_df.select("path", F.col("target").alias("entry"))
        .union(file_sizes_df.select("path", F.lit(0).cast("long")))
        .distinct()
        .join(file_sizes_df, "path")
        .where("entry < size")
        .join(exit_edges_df, ["path", "entry"], "left")
        .select("path", "entry", "target", (F.col("entry") == 0).alias("reached"))
    )
    for _ in range(max(max_splits_per_file - 1, 0).bit_length()):
        next_hops_df = nodes_df.select(
            "path", F.col("entry").alias("target"), F.col("target").alias("next")
        )
        reached_targets_df = nodes_df.where("reached").select(
            "path", F.col("target").alias("entry"), F.lit(True).alias("marked")
        )
        nodes_df = materialize(
            nodes_df.join(next_hops_df, ["path", "target"], "left")
            .join(reached_targets_df, ["path", "entry"], "left")
            .select(
                "path",
                "entry",
                F.col("next").alias("target"),
                F.coalesce("marked", "reached").alias("reached"),
            )
        )
    return nodes_df.where("reached").select("path", "entry")


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _iter_rows(batches):
        for offset, record in _reachable_records(split):
            rows.append(
                {"path": split["path"], "offset": offset, **_record_to_row(record)}
            )
            buffered_bytes += len(record.block) + 1024
            if buffered_bytes >= arrays.SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _reachable_records(split: dict) -> Iterator[tuple[int, Record]]:
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    _, is_reachable = _follow_offset_chains(offsets, successors, split["entry"])
    if (chain_end := successors[is_reachable].max(initial=split["entry"])) < split[
        "end"
    ]:
        raise ValueError(
            f"{split['path']} is damaged: no record starts at offset {chain_end}"
        )
    with open_file(split["path"]) as file:
        archive = ArchiveSplit(file, split["start"], split["end"])
        for offset, successor in zip(
            offsets[is_reachable].tolist(), successors[is_reachable].tolist()
        ):
            for record in archive.records(offset, successor):
                yield offset, record


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    payload = record.block
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = parse_header_fields(http_header)
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        payload = None
        payload_bytes = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    else:
        payload_bytes = len(payload)
        digest = _digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
        "warc_fields": fields,
        "http_fields": http_fields,
    }
