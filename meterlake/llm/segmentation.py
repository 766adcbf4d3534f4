"""Encode texts as multiple distinct SentencePiece segmentations, and decode them back to text.

Training on varied segmentations makes a model robust to spelling variation. Sampling without
replacement avoids spending a training pass on a duplicate, and the inclusion probabilities give
unbiased weights: the sum of f * exp(log_prob - log_inclusion) over a text's samples estimates the
expected value of f over all its segmentations. Encoding is map-only, so it requires no shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm import arrays
from meterlake.llm.files import WorkerSingleton, read_vocabulary_file
from meterlake.llm.gumbel_search import search_all
from meterlake.llm.piece_lattice import PieceModel
from meterlake.llm.rows import quoted_col, unpack_rows, text_or_empty, pack_row

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_SAMPLE_SCHEMA = pa.schema(
    {
        "sample_no": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "log_prob": pa.float64(),
        "perturbed": pa.float64(),
        "log_inclusion": pa.float64(),
        "restores_text": pa.bool_(),
    }
)


def sample_segmentations(
    docs: DataFrame,
    samples: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    model_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw `samples` distinct segmentations per text, or all of them if it has fewer.

    Returns one row per segmentation with `key`, sample_no (0-based, by descending `perturbed`
    score), ids, log_prob, perturbed, log_inclusion and restores_text. restores_text indicates
    whether the ids decode to the original text, which holds unless the model normalizes it (as
    every model does with U+2581). A lower `alpha` flattens the distribution.

    Sampling is deterministic given `seed`, the row's key and its text, so duplicate rows get the
    same samples. A null key is treated like any other key. A null or empty text has a single
    segmentation with no ids. Texts are never truncated, and other columns are ignored.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be positive, and alpha between 0 and 1")
    model = WorkerSingleton(
        docs.sparkSession,
        PieceModel,
        read_vocabulary_file(model_path, _DEFAULT_MODEL_FILE),
    )
    input_df = docs.select(
        quoted_col(key).alias("key"),
        F.xxhash64(F.lit(seed), quoted_col(key)).alias("seed"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["text"]):
                yield _encode(batch[row_slice], model.get(), samples, alpha)

    schema = StructType([input_df.schema["key"], *from_arrow_schema(_SAMPLE_SCHEMA)])
    return input_df.mapInArrow(encode_partition, schema).withColumnRenamed("key", key)


def decode_segmentations(
    encoded_df: DataFrame,
    *,
    model_path: str | None = None,
    ids: str = "ids",
    text: str = "text",
) -> DataFrame:
    """Decode each row's `ids` into the `text` column, replacing any existing column of that name.

    A null array decodes to null. Null and control ids are skipped, and unknown ids fail the job.
    """
    model = WorkerSingleton(
        encoded_df.sparkSession,
        PieceModel,
        read_vocabulary_file(model_path, _DEFAULT_MODEL_FILE),
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = arrays.lengths_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = model.get().decode(id_lists.flatten().to_numpy(), bounds)
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    decoded_df = encoded_df.select(
        pack_row(), decode(F.array_compact(quoted_col(ids))).alias("text")
    )
    return unpack_rows(decoded_df, encoded_df.columns, {text: F.col("text")})


def _encode(
    batch: pa.RecordBatch, model: PieceModel, samples: int, alpha: float
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    normalized = pa.array([model.normalize(text) for text in texts], pa.large_string())
    lattice, starts = model.vocabulary.lattice(normalized, alpha)
    seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
    row_indices, sample_numbers, ids, log_probs, perturbed, log_inclusions = zip(
        *(
            (row_idx, sample_no, *sample, search.log_inclusion(sample))
            for row_idx, search in enumerate(
                search_all(lattice, starts, seeds, samples)
            )
            for sample_no, sample in enumerate(search.samples)
        )
    )
    flat_ids = np.concatenate(ids)
    bounds = arrays.lengths_to_bounds([len(sample_ids) for sample_ids in ids])
    restores_text = [
        decoded == texts[row_idx]
        for decoded, row_idx in zip(model.decode(flat_ids, bounds), row_indices)
    ]
    id_lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat_ids)
    result = pa.record_batch(
        [sample_numbers, id_lists, log_probs, perturbed, log_inclusions, restores_text],
        _SAMPLE_SCHEMA,
    )
    return result.add_column(0, "key", batch["key"].take(list(row_indices)))
