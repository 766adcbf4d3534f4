"""Store token ids in raw binary shards, with an index for constant-time document lookup.

    shard-N.bin  raw little-endian token ids; shards are ordered by key
    index-N.mph  a minimal perfect hash of one partition of the keys: the key count, the pilots, and
                 per slot a key fingerprint with the document's shard, offset and length
    keys/        Parquet: each key with its `occurrence`, which numbers the documents that share it
    store.json   the id type, the index partition count and the token count per shard; written last

The index does not store the keys themselves. An unknown key still hashes to a slot, and is rejected
because its fingerprint does not match.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm import arrays, perfect_hash
from meterlake.llm.files import (
    WorkerSingleton,
    create_empty_folder,
    open_file,
    publish_file,
    read_vocabulary_file,
)
from meterlake.llm.rows import quoted_col, text_or_empty
from meterlake.llm.word_encoder import WordEncoder
from meterlake.session import create_local_df, materialize
from meterlake.sources import storage

_COUNT, _PILOT = np.dtype("<i8"), np.dtype("<i4")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_ENCODE_BYTES = 4 << 20
_IDS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A completed token store at the fully qualified path `folder`."""

    folder: str
    id_type: str
    index_parts: int
    shard_ids: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        folder = storage.qualify_path(spark, folder)
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `key` and `occurrence` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's ids, or None if not found. Uses four small reads and no Spark job."""
        lookup_key = str(occurrence) if key is None else f"{occurrence}:{key}"
        digest = hashlib.sha256(lookup_key.encode()).digest()
        hashes = np.frombuffer(digest, "<u8", 2).reshape(1, 2)
        partition_id = int.from_bytes(digest[-4:], "big") % self.index_parts
        with open_file(_index_path(self.folder, partition_id)) as file:
            num_keys = int(_read(file, _COUNT, 0)[0])
            if not num_keys:
                return None
            bucket = perfect_hash.compute_buckets(hashes, num_keys)[0]
            pilot = _read(file, _PILOT, _COUNT.itemsize + bucket * _PILOT.itemsize)
            slot = perfect_hash.compute_slots(hashes, pilot, num_keys)[0]
            entry = _read(
                file, _SLOT_DTYPE, _slots_start(num_keys) + slot * _SLOT_DTYPE.itemsize
            )[0]
        if entry["fingerprint"] != hashes[0, 1]:
            return None
        with open_file(_shard_path(self.folder, entry["shard"])) as file:
            return _read_ids(file, self.id_type, entry["offset"], entry["n_tokens"])

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by `key` and `occurrence`, dropping rows that are not in the store.

        Adds `start` (the document's global token offset), `n_tokens`, and `ids` as a binary column
        of little-endian 32-bit integers.
        """
        keys_df = keys_df.select("key", "occurrence")
        location_schema = _extend_schema(
            keys_df, "shard LONG, offset LONG, n_tokens LONG"
        )
        return (
            _with_key_hashes(keys_df, self.index_parts)
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                partial(_lookup_index_entries, folder=self.folder), location_schema
            )
            .repartition("shard", F.floor(F.col("offset") / _IDS_PER_READ))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._fetch,
                _extend_schema(keys_df, "start LONG, n_tokens LONG, ids BINARY"),
            )
        )

    def _fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the token ids at sorted locations, coalescing contiguous documents into one read."""
        shard_starts = arrays.lengths_to_bounds(self.shard_ids)
        for batch in batches:
            shards, offsets, token_counts = (
                batch[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            batch_offsets = arrays.lengths_to_bounds(token_counts)[:-1]
            grouping_keys = (
                shards,
                offsets - batch_offsets,
                batch_offsets // arrays.SLICE_BYTES,
            )
            read_bounds = reduce(
                np.union1d, map(arrays.run_bounds, grouping_keys)
            ).tolist()
            for row_slice in map(slice, read_bounds, read_bounds[1:]):
                shard = shards[row_slice.start]
                bounds = arrays.lengths_to_bounds(token_counts[row_slice])
                with open_file(_shard_path(self.folder, shard)) as file:
                    ids = _read_ids(
                        file, self.id_type, offsets[row_slice.start], bounds[-1]
                    )
                packed_ids = arrays.to_binary_array(ids.astype("<u4"), 4 * bounds).cast(
                    pa.binary()
                )
                token_columns = [
                    shard_starts[shard] + offsets[row_slice],
                    token_counts[row_slice],
                    packed_ids,
                ]
                yield pa.record_batch(
                    [*batch[row_slice].columns[:2], *token_columns],
                    ["key", "occurrence", "start", "n_tokens", "ids"],
                )


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    keys_per_part: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the ids to a new `folder` by ascending key.

    Keys are integers or strings, and nulls sort last. All documents that share a key are stored,
    including duplicate rows, ordered by text hash. A null or empty text is stored as just `end_id`.
    Texts are never truncated, other columns are ignored, and empty input produces an empty store.
    Each shard holds one Spark shuffle partition.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary_file(tokenizer_path, "byte_bpe_50k.json")
    id_type = WordEncoder(tokenizer_json).id_type
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"end_id {end_id} does not fit this vocabulary's ids")
    folder = create_empty_folder(spark, folder)
    input_df = docs.select(
        quoted_col(key), F.make_valid_utf8(text_or_empty(text))
    ).toDF("key", "text")
    sort_cols = (F.asc_nulls_last("key"), "text_hash")
    encoder = WorkerSingleton(spark, WordEncoder, tokenizer_json)
    locations_df = materialize(
        input_df.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_write_shard, folder=folder, encoder=encoder, end_id=end_id),
            _extend_schema(
                input_df.select("key"),
                "shard LONG, offset LONG, n_tokens LONG, row_no LONG",
            ),
        )
    )
    shard_stats = sorted(
        locations_df.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect()
    )
    row_bounds = arrays.lengths_to_bounds(
        [num_docs for _, num_docs, _ in shard_stats]
    ).tolist()
    row_offsets = zip((shard for shard, _, _ in shard_stats), row_bounds)
    entries_df = materialize(
        _number_occurrences(
            locations_df,
            create_local_df(spark, row_offsets, "shard LONG, first_row LONG"),
        )
    )
    entries_df.select("key", "occurrence").write.parquet(f"{folder}/keys")

    num_partitions = max(-(-row_bounds[-1] // keys_per_part), 1)
    all_partitions = spark.range(num_partitions).toDF("part").groupBy("part")
    indexed_df = all_partitions.cogroup(
        _with_key_hashes(entries_df, num_partitions).groupBy("part")
    ).applyInArrow(
        lambda partition, entries: _write_index(partition, entries, folder), "part LONG"
    )
    indexed_df.write.format("noop").mode("overwrite").save()

    tokens_by_shard = {shard: num_tokens for shard, _, num_tokens in shard_stats}
    shard_sizes = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    store = TokenStore(folder, id_type.str, num_partitions, shard_sizes)
    with publish_file(f"{folder}/store.json") as file:
        metadata = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        file.write(json.dumps(metadata).encode())
    return store


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def _number_occurrences(
    locations_df: DataFrame, row_offsets_df: DataFrame
) -> DataFrame:
    """Assign a 0-based `occurrence` to the documents of each key.

    Rows with equal keys are adjacent, so the occurrence is the offset from the key's first row.
    """
    numbered_df = locations_df.join(row_offsets_df, "shard").withColumn(
        "number", F.expr("first_row + row_no")
    )
    duplicate_keys_df = materialize(
        numbered_df.groupBy(F.col("key").alias("shared_key"))
        .agg(F.min("number").alias("first"), F.count("*").alias("documents"))
        .filter("documents > 1")
    )
    occurrence = F.coalesce(F.col("number") - F.col("first"), F.lit(0)).alias(
        "occurrence"
    )
    joined_df = numbered_df.join(
        duplicate_keys_df, F.col("key").eqNullSafe(F.col("shared_key")), "left"
    )
    return joined_df.select("key", occurrence, *_LOCATION_COLUMNS)


def _with_key_hashes(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add each key's two `hashes` and its index partition `part`. Must match `TokenStore.get`."""
    lookup_key = F.concat_ws(
        ":", F.col("occurrence").cast("string"), F.col("key").cast("string")
    )
    digest = F.sha2(lookup_key, 256)
    partition_id = (
        F.conv(F.substring(digest, 57, 8), 16, 10).cast("long") % num_partitions
    )
    return keys_df.withColumns(
        {"hashes": F.unhex(F.substring(digest, 1, 32)), "part": partition_id}
    )


def _hash_pairs(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten(column)[0].view("<u8").reshape(-1, 2)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index-{partition_id:06d}.mph"


def _slots_start(num_keys: int) -> int:
    return _COUNT.itemsize + perfect_hash.bucket_count(num_keys) * _PILOT.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )


def _read_ids(file: pa.NativeFile, id_type: str, offset: int, count: int) -> np.ndarray:
    dtype = np.dtype(id_type)
    return _read(file, dtype, offset * dtype.itemsize, count)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerSingleton,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    token_offset = 0
    row_offset = 0
    with publish_file(_shard_path(folder, shard)) as file:
        for batch in chain([first_batch], batches):
            for row_slice in arrays.slice_by_bytes(batch["text"], _ENCODE_BYTES):
                ids, bounds = encoder.get().encode(batch["text"][row_slice])
                file.write(np.insert(ids, bounds[1:], end_id).tobytes())
                row_indices = np.arange(len(bounds) - 1)
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "shard": np.full(len(row_indices), shard),
                        "offset": token_offset + bounds[:-1] + row_indices,
                        "n_tokens": np.diff(bounds) + 1,
                        "row_no": row_offset + row_indices,
                    }
                )
                token_offset, row_offset = token_offset + len(ids) + len(
                    row_indices
                ), row_offset + len(row_indices)


def _write_index(partition: pa.Table, entries: pa.Table, folder: str) -> pa.Table:
    num_keys = entries.num_rows
    with publish_file(_index_path(folder, partition["part"][0].as_py())) as file:
        file.write(np.array(num_keys, _COUNT).tobytes())
        if num_keys:
            hashes = _hash_pairs(entries["hashes"])
            pilots = perfect_hash.find_pilots(hashes)
            key_pilots = pilots[perfect_hash.compute_buckets(hashes, num_keys)]
            slot_indices = perfect_hash.compute_slots(hashes, key_pilots, num_keys)
            slots = np.zeros(num_keys, _SLOT_DTYPE)
            slots["fingerprint"][slot_indices] = hashes[:, 1]
            for name in _LOCATION_COLUMNS:
                slots[name][slot_indices] = entries[name].to_numpy()
            file.write(pilots.astype(_PILOT).tobytes() + slots.tobytes())
    return partition


def _lookup_index_entries(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        partition_bounds = arrays.run_bounds(partition_ids).tolist()
        for row_slice in map(slice, partition_bounds, partition_bounds[1:]):
            with open_file(_index_path(folder, partition_ids[row_slice.start])) as file:
                num_keys = int(_read(file, _COUNT, 0)[0])
                if not num_keys:
                    continue
                pilots = _read(
                    file, _PILOT, _COUNT.itemsize, perfect_hash.bucket_count(num_keys)
                )
                slots = _read(file, _SLOT_DTYPE, _slots_start(num_keys), num_keys)
            hashes = _hash_pairs(batch["hashes"][row_slice])
            key_pilots = pilots[perfect_hash.compute_buckets(hashes, num_keys)]
            entries = slots[perfect_hash.compute_slots(hashes, key_pilots, num_keys)]
            locations = [entries[name].astype(np.int64) for name in _LOCATION_COLUMNS]
            column_names = ["key", "occurrence", *_LOCATION_COLUMNS]
            candidates = pa.record_batch(
                [*batch[row_slice].columns[:2], *locations], column_names
            )
            yield candidates.filter(entries["fingerprint"] == hashes[:, 1])
