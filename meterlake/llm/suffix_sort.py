"""Sort suffixes using polynomial hashes, and find repeated substrings among adjacent suffixes.

Precomputed prefix hashes let any two substrings be tested for equality in constant time. A binary
search finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. A merge sort uses this comparison to sort many groups of suffixes at once. The result is
verified against the raw bytes, and the sort is retried with another base if a hash collision made
it incorrect.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from meterlake.llm import arrays


def hash_bases() -> Iterator[int]:
    """Generate bases for hashing mod 2^64 indefinitely. Each is 5 mod 8, for a maximal period."""
    return (int(arrays.mix64(np.array([attempt]))[0]) & ~7 | 5 for attempt in count())


def powers_of(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the prefix hashes, where element i is the sum of data[j] * base^j for all j < i."""
    prefixes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefixes[1:])
    return prefixes


class _Suffixes:
    """The substrings data[start : start + length], each identified by its index in `starts`."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        powers = powers_of(base, len(data) + 1)
        self._prefixes = prefix_hashes(data, powers)
        self._scales = powers[starts]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, using binary search over the prefix hashes."""
        start_a = self._starts[a]
        start_b = self._starts[b]
        scale_a = self._scales[a]
        scale_b = self._scales[b]
        max_lcp = np.minimum(self._lengths[a], self._lengths[b])

        def compute_hash_diff(length: np.ndarray) -> np.ndarray:
            # Scale each side by the other's power of the base to make the hashes comparable.
            prefixes = self._prefixes
            return (
                prefixes[start_a + length] * scale_b
                - prefixes[start_b + length] * scale_a
            )

        lcp = np.zeros(len(a), np.int64)
        initial_diff = compute_hash_diff(lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                compute_hash_diff(candidate_lcp) == initial_diff, candidate_lcp, lcp
            )
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether a <= b for each pair, given its LCP length."""
        is_smaller = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp == self._lengths[a]) | (is_smaller & (lcp < self._lengths[b]))

    def verified(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw data that every pair shares its first `lcp` bytes and a <= b."""
        text = self._data.tobytes()
        pairs = zip(self._starts[a].tolist(), self._starts[b].tolist(), lcp.tolist())
        prefixes_match = all(
            text[i : i + length] == text[j : j + length] for i, j, length in pairs
        )
        return prefixes_match and bool(self.in_order(a, b, lcp).all())

    def mergesort(self, ranks: np.ndarray) -> np.ndarray | None:
        """Return the indices that sort each group, or None if the comparisons are inconsistent.

        `ranks` holds each suffix's initial position within its group. Two runs are merged by
        binary searching the left run for each element of the right run.
        """
        order = np.arange(len(ranks))
        for level in range(int(ranks.max(initial=0)).bit_length()):
            width = 1 << level
            is_right = (ranks & width) > 0
            right_positions = np.flatnonzero(is_right)
            right_suffixes = order[right_positions]
            run_offsets = ranks[right_positions] & (width - 1)
            insertion_points = right_positions - run_offsets - width
            for step in [*(1 << bit for bit in reversed(range(level))), 1]:
                probe = order[insertion_points + (step - 1)]
                insertion_points += step * self.in_order(
                    probe, right_suffixes, self.extension(probe, right_suffixes)
                )
            target_positions = insertion_points + run_offsets
            if (np.diff(target_positions) <= 0).any():
                return None
            merged = np.empty_like(order)
            is_unfilled = np.ones(len(order), bool)
            merged[target_positions], is_unfilled[target_positions] = (
                right_suffixes,
                False,
            )
            merged[is_unfilled] = order[~is_right]
            order = merged
        return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_bounds: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes, truncated to `lengths`, within each group delimited by `group_bounds`.

    Returns the sort order and the LCP array: the length in bytes of the prefix that each suffix
    shares with the next one, or -1 for the last suffix of a group.
    """
    ranks = np.arange(len(starts)) - np.repeat(group_bounds[:-1], np.diff(group_bounds))
    pair_indices = np.flatnonzero(ranks[1:] > 0)
    for base in bases or hash_bases():
        suffixes = _Suffixes(data, starts, lengths, base)
        order = suffixes.mergesort(ranks)
        if order is None:
            continue
        lcp = np.full(len(starts), -1)
        lcp[pair_indices] = suffixes.extension(
            order[pair_indices], order[pair_indices + 1]
        )
        if suffixes.verified(
            order[pair_indices], order[pair_indices + 1], lcp[pair_indices]
        ):
            return order, lcp
    raise ArithmeticError("hashes collide under every base")


def find_repeats_around_anchors(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    group_bounds: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the span of each segment covered by long matches with other segments in its group.

    Segments are delimited by `bounds` and aligned on anchors `anchor_offsets` bytes from their
    starts. Every match of at least `min_bytes` spans the anchor. A maximal match starts where the
    two texts preceding the anchor diverge, so sorting those texts reversed identifies the candidate
    suffixes to sort.

    Returns the indices of the matched segments, and the span's start and end offsets within each.
    """
    anchors = bounds[:-1] + anchor_offsets
    order, lcp = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, group_bounds
    )
    positions, depths, node_ids = _find_internal_nodes(lcp)
    segments = order[positions]
    starts = anchors[segments] - depths
    lengths = bounds[segments + 1] - starts
    long_enough = lengths >= min_bytes
    segments = segments[long_enough]
    starts = starts[long_enough]
    lengths = lengths[long_enough]

    order, lcp = sort_suffixes(
        data, starts, lengths, arrays.run_bounds(node_ids[long_enough])
    )
    match_lengths = np.maximum(lcp, np.roll(lcp, 1))
    matched_suffixes = order[match_lengths >= min_bytes]
    match_lengths = match_lengths[match_lengths >= min_bytes]
    span_starts = bounds[1:].copy()
    span_ends = bounds[:-1].copy()
    np.minimum.at(span_starts, segments[matched_suffixes], starts[matched_suffixes])
    np.maximum.at(
        span_ends, segments[matched_suffixes], starts[matched_suffixes] + match_lengths
    )
    matched = np.flatnonzero(span_starts < span_ends)
    return (
        matched,
        span_starts[matched] - bounds[matched],
        span_ends[matched] - bounds[matched],
    )


def _find_internal_nodes(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the internal nodes of the trie of sorted strings from their LCP array.

    Returns parallel arrays with one entry for each string under each node: the string's sorted
    position, the node's depth and the node's id.
    """
    pair_indices = np.flatnonzero(lcp >= 0)
    interval_starts, sizes, depths = ([np.empty(0, np.int64)] for _ in range(3))
    while len(pair_indices):
        run_bounds = arrays.run_bounds(pair_indices - np.arange(len(pair_indices)))
        interval_starts.append(pair_indices[run_bounds[:-1]])
        sizes.append(np.diff(run_bounds) + 1)
        depths.append(np.minimum.reduceat(lcp[pair_indices], run_bounds[:-1]))
        pair_indices = pair_indices[
            lcp[pair_indices] > np.repeat(depths[-1], np.diff(run_bounds))
        ]
    bounds = arrays.lengths_to_bounds(np.concatenate(sizes))
    node_ids = arrays.parent_indices(bounds)
    positions = (
        np.concatenate(interval_starts)[node_ids]
        + np.arange(len(node_ids))
        - bounds[node_ids]
    )
    return positions, np.concatenate(depths)[node_ids], node_ids
