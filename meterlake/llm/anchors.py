"""Content-defined anchors (minimizers) for grouping the suffixes of a corpus.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the quarter-length
substring with the smallest hash, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor, and each such run of windows forms a *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterlake.llm import arrays
from meterlake.llm.suffix_sort import hash_bases, powers_of, prefix_hashes

_BLOCK_WINDOWS = 1 << 16


class Segments(NamedTuple):
    """Parallel arrays of text index, start, length, anchor offset (`lead`) and anchor hash.

    Rows with `is_echo` set describe a span that repeats with a short period, not a segment.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    is_echo: np.ndarray


class Segmenter:
    """Splits texts into segments block by block, so memory use is independent of text length."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.anchor_bytes = max(window // 4, 1)
        base = next(hash_bases())
        self._powers = powers_of(base, _BLOCK_WINDOWS + window)
        self._inverses = (
            powers_of(pow(base, -1, 2**64), _BLOCK_WINDOWS + window)
            * arrays.GOLDEN_RATIO_64
        )
        self._place_mask = np.uint64((1 << len(self._powers).bit_length()) - 1)

    def segments(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[Segments]:
        """Yield segments that together cover every window of the flattened texts."""
        for block_start in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            block = data[block_start : block_start + _BLOCK_WINDOWS + self.window - 1]
            yield self._segments(block, bounds - block_start)

    def _segments(self, block: np.ndarray, bounds: np.ndarray) -> Segments:
        prefixes = prefix_hashes(block, self._powers)
        hashes = prefixes[self.anchor_bytes :] - prefixes[: -self.anchor_bytes]
        hashes *= self._inverses[: len(hashes)]
        min_positions = self._places_of_minima(hashes)
        for boundary in bounds[(bounds > 0) & (bounds < len(block))].tolist():
            min_positions[max(boundary - self.window + 1, 0) : boundary] = -1
        runs = arrays.run_bounds(min_positions)
        within_text = min_positions[runs[:-1]] >= 0
        starts = runs[:-1][within_text]
        ends = runs[1:][within_text] + self.window - 1
        text_ids = np.searchsorted(bounds, starts, "right") - 1

        # Periodic text would produce one identical segment per period, so keep only the first.
        segment_hashes = (prefixes[ends] - prefixes[starts]) * self._inverses[starts]
        hash_runs = arrays.run_bounds(
            segment_hashes + arrays.mix64(text_ids * len(self._powers) + ends - starts)
        )
        keep_mask = np.ones(len(starts), bool)
        is_periodic = np.zeros(len(starts), bool)
        anchor_positions = min_positions[starts]
        for run in np.flatnonzero(np.diff(hash_runs) > 1):
            first = hash_runs[run]
            last = hash_runs[run + 1] - 1
            span = block[starts[first] : ends[last]]
            period = starts[first + 1] - starts[first]
            num_windows = len(span) - self.window + 1
            can_collapse = (
                text_ids[first] == text_ids[last] and num_windows >= 2 * period
            )
            if can_collapse and np.array_equal(span[period:], span[:-period]):
                keep_mask[first + 1 : last], is_periodic[last], starts[last] = (
                    False,
                    True,
                    starts[first],
                )
        columns = (
            text_ids,
            starts - bounds[text_ids],
            ends - starts,
            anchor_positions - starts,
            hashes[anchor_positions].view(np.int64),
            is_periodic,
        )
        return Segments(*(column[keep_mask] for column in columns))

    def _places_of_minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, choosing the leftmost on ties."""
        minima = hashes & ~self._place_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        target_width = self.window - self.anchor_bytes + 1
        while width < target_width:
            step = min(width, target_width - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & self._place_mask).view(np.int64)
