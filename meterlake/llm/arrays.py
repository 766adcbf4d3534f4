"""NumPy views of the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so process batches in slices.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that decorrelates its inputs."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each flattened element, given the item `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = run_bounds(
        lengths_to_bounds(lengths + _ROW_BYTES)[:-1] // target_bytes
    ).tolist()
    return map(slice, split_points, split_points[1:])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch into tables of about `target_rows` rows without splitting any group.

    The input must be sorted by the integer column `key`.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        if not table.num_rows:
            continue
        group_starts = run_bounds(table[key].to_numpy())[:-1]
        split_points = group_starts[
            run_bounds(group_starts // target_rows)[:-1]
        ].tolist()
        for start, stop in zip(split_points, split_points[1:]):
            yield table[start:stop]
        pending_batches = table[split_points[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at `bounds`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def char_counts(values: pa.Array) -> np.ndarray:
    """Count the code points in each element of an array built by `to_binary_array`."""
    return pc.utf8_length(values.view(pa.large_string())).to_numpy()


class Words(NamedTuple):
    """Words from a batch of texts. The words of text i are at indices bounds[i]:bounds[i + 1]."""

    bounds: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    chars: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split flattened texts into words on ASCII whitespace."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    starts = np.flatnonzero(is_word_start)
    word_bytes = data[is_word_byte]
    unique_words, codes = distinct(
        to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
    )
    digests = map(xxhash.xxh3_64_intdigest, unique_words.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(digests, np.uint64, len(unique_words))
    return Words(
        np.searchsorted(starts, bounds),
        starts,
        hashes[codes],
        char_counts(unique_words)[codes],
    )
