"""Word shingling, min-max hash signatures and exact Jaccard similarity checks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm import arrays

_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct, ASCII-lowercased `width`-word shingles as sorted 64-bit hashes.

    A text with fewer than `width` words yields one shingle, or an empty set if it has no words.
    """
    for row_slice in arrays.slice_by_bytes(texts):
        words = arrays.find_words(*arrays.flatten(pc.ascii_lower(texts[row_slice])))
        word_counts = np.diff(words.bounds)
        words_remaining = np.repeat(words.bounds[1:], word_counts) - np.arange(
            len(words.hashes)
        )
        hashes = words.hashes
        for offset in range(1, width):
            hashes = arrays.mix64(hashes) + np.roll(words.hashes, -offset) * (
                words_remaining > offset
            )
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        for start, count in zip(words.bounds.tolist(), shingle_counts.tolist()):
            shingles = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


class MinMaxHash:
    """LSH signatures that keep both the minimum and the maximum of each permutation (Ji, 2013).

    Two sets have the same minimum (or maximum) with probability equal to their Jaccard similarity,
    so bands * rows values need only half as many permutations. A permutation's minimum and maximum
    never share a band, which keeps the values within a band independent. With the defaults, the
    false negative rate at similarity 0.8 is one in eight million.
    """

    def __init__(self, bands: int = 40, rows: int = 5, seed: int = 0) -> None:
        if bands < 2 or bands % 2 or rows < 1:
            raise ValueError("bands must be even, and bands and rows positive")
        self.bands, self.rows = bands, rows
        # An odd factor and a shift define an affine permutation of 32-bit values.
        coefficients = arrays.mix64(
            arrays.mix64(np.array([seed])) + np.arange(bands * rows, dtype=np.uint64)
        )
        factors, self._shifts = coefficients.astype(np.uint32).reshape(2, -1)
        self._factors = factors | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a shingle set: all minima followed by all maxima."""
        factors, shifts = self._factors, self._shifts
        min_hashes = np.full_like(shifts, np.iinfo(np.uint32).max)
        max_hashes = np.zeros_like(shifts)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            permuted = factors[:, None] * batch
            permuted += shifts[:, None]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each row of `signatures`."""
        bands = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = arrays.mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = arrays.mix64(keys + bands[:, :, row])
        return keys.view(np.int64)


def jaccard_adjacency_matrix(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of set pairs with Jaccard similarity >= `threshold_pct` percent.

    Only off-diagonal entries are meaningful.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    doc_freqs = np.diff(arrays.run_bounds(elements[order]))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    bounds = arrays.lengths_to_bounds(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, len(bounds) - 1, _SHINGLE_BATCH_SIZE):
        batch_bounds = bounds[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(batch_bounds) - 1), np.float32)
        incidence[
            set_indices[batch_bounds[0] : batch_bounds[-1]],
            arrays.parent_indices(batch_bounds),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    return (100 + threshold_pct) * intersection_sizes >= threshold_pct * np.add.outer(
        sizes, sizes
    )
