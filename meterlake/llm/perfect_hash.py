"""A minimal perfect hash function using hash and displace (Belazzougui et al., 2009).

Each key is a pair of 64-bit hashes and is assigned to a small bucket. In descending order of size,
each bucket gets a *pilot* (a hash seed) that maps its keys to free slots. A single-key bucket
encodes its slot directly as a negative pilot. As a result, n keys fill exactly n slots, and a
lookup reads one pilot.
"""

from itertools import count

import numpy as np

from meterlake.llm import arrays

_KEYS_PER_BUCKET = 3
_PILOT_BATCH_SIZE = 64


def bucket_count(n_keys: int) -> int:
    return -(-n_keys // _KEYS_PER_BUCKET)


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each row of `hashes` in a table with `n_keys` keys."""
    return (arrays.mix64(hashes[:, 0]) % np.uint64(bucket_count(n_keys))).view(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot index of each row of `hashes`, given its pilot."""
    mixed = arrays.mix64(
        arrays.mix64(hashes[..., 0] ^ arrays.mix64(pilots)) ^ hashes[..., 1]
    )
    return np.where(pilots < 0, ~pilots, (mixed % np.uint64(n_keys)).view(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that every row of `hashes` maps to a unique slot."""
    n_keys = len(hashes)
    if len(np.unique(hashes, axis=0)) < n_keys:
        raise ValueError("two keys have the same hashes")
    buckets = compute_buckets(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    grouped_hashes = hashes[np.argsort(buckets)]
    bounds = arrays.lengths_to_bounds(sizes)
    pilots = np.zeros(len(sizes), np.int32)
    occupied = np.zeros(n_keys, bool)
    for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        bucket_hashes = grouped_hashes[bounds[bucket] : bounds[bucket + 1]]
        for batch_start in count(0, _PILOT_BATCH_SIZE):
            candidates = np.arange(batch_start, batch_start + _PILOT_BATCH_SIZE)
            slots = np.sort(compute_slots(bucket_hashes, candidates[:, None], n_keys))
            valid = np.flatnonzero(
                ~occupied[slots].any(axis=1) & np.diff(slots).all(axis=1)
            )
            if len(valid):
                pilots[bucket], occupied[slots[valid[0]]] = candidates[valid[0]], True
                break
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
