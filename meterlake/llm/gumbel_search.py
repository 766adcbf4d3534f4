"""Sample lattice paths without replacement using Gumbel-perturbed A* search.

If every path's log-probability is perturbed with independent Gumbel noise, the top k paths are a
sample without replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down: each
set of paths is assigned its maximum perturbed score, which is a Gumbel variable located at the
set's log-probability (Maddison, Tarlow and Minka, 2014). That score is an exact A* priority.
"""

import heapq
import math
import random
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from meterlake.llm import arrays
from meterlake.llm.piece_lattice import UNIT_END, Lattice


class Sample(NamedTuple):
    """A sampled path's piece IDs, log-probability and Gumbel-perturbed log-probability."""

    ids: np.ndarray
    log_prob: float
    perturbed: float


class _SearchRegion(NamedTuple):
    """The set of paths with the prefix path[:depth] + `turn`, which ends at `node` of `unit`.

    If `tails` (the suffix log-probabilities of `path`) is set, `path` itself is excluded.
    """

    path: np.ndarray
    depth: int
    turn: tuple[int, ...]
    log_prob: float
    unit: int
    node: int
    tails: np.ndarray | None


class Search:
    """A* search state for one text, where `starts` holds the start node of each unit."""

    def __init__(self, lattice: Lattice, starts: np.ndarray, seed: int) -> None:
        self._lattice, self._starts = lattice, starts
        self._random = random.Random(seed)
        self._ties = count()
        self._agenda: list[tuple[float, int, _SearchRegion]] = []
        self.samples: list[Sample] = []
        root_region = _SearchRegion(
            np.empty(0, np.int64), 0, (), 0.0, *self._enter(0), None
        )
        self._push(self._gumbel(0.0), root_region)

    def next_leg(self) -> tuple[np.ndarray, int] | None:
        """Expand regions until the highest-scoring one contains no previously sampled path.

        The rest of that region's best path is distributed as a plain random descent. Return the
        nodes to descend from and a random key, so that this long descent can be batched across
        texts. Return None if no paths remain.
        """
        while self._agenda and self._agenda[0][2].tails is not None:
            self._expand()
        if not self._agenda:
            return None
        region = self._agenda[0][2]
        nodes = self._starts[region.unit :].copy()
        nodes[:1] = region.node
        return nodes, self._random.getrandbits(64)

    def complete(self, descent: np.ndarray) -> None:
        """Record the top region's best path as a sample and requeue the rest of the region."""
        score, region = self._pop()
        path = np.concatenate(
            [region.path[: region.depth], np.array(region.turn, int), descent]
        )
        suffix_log_probs = np.zeros(len(path) + 1)
        suffix_log_probs[-2::-1] = (
            np.cumsum(self._lattice.log_prob[path[::-1]]) if len(path) else 0.0
        )
        self.samples.append(
            Sample(self._lattice.piece[path], float(suffix_log_probs[0]), score)
        )
        remainder = region._replace(
            path=path, depth=len(path) - len(descent), turn=(), tails=suffix_log_probs
        )
        self._push_below(score, remainder)

    def log_inclusion(self, sample: Sample) -> float:
        """Return the log-probability that a perturbed sample outscores the best unsampled path."""
        if not self._agenda:
            return 0.0
        margin = sample.log_prob + self._agenda[0][0]
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _expand(self) -> None:
        """Split the top region on its next edge. One child inherits the parent's score."""
        score, region = self._pop()
        lattice = self._lattice
        path = region.path
        depth = region.depth
        children = []
        for edge in range(
            lattice.first_edge[region.node], lattice.last_edge[region.node] + 1
        ):
            log_prob = region.log_prob + lattice.log_prob.item(edge)
            node = lattice.target.item(edge)
            position = (
                self._enter(region.unit + 1)
                if node == UNIT_END
                else (region.unit, node)
            )
            if edge == path.item(depth):
                children.append(
                    _SearchRegion(
                        path, depth + 1, (), log_prob, *position, region.tails
                    )
                )
            else:
                children.append(
                    _SearchRegion(path, depth, (edge,), log_prob, *position, None)
                )
        best_child = max(children, key=lambda child: self._gumbel(_log_mass(child)))
        self._push(score, best_child)
        for child in children:
            if child is not best_child:
                self._push_below(score, child)

    def _enter(self, unit: int) -> tuple[int, int]:
        return unit, self._starts.item(unit) if unit < len(self._starts) else UNIT_END

    def _gumbel(self, location: float) -> float:
        return location - math.log(
            -math.log((self._random.getrandbits(52) + 0.5) / 2**52)
        )

    def _push_below(self, upper_bound: float, region: _SearchRegion) -> None:
        """Enqueue a region, if non-empty, with a Gumbel score truncated at `upper_bound`."""
        if (log_mass := _log_mass(region)) > -math.inf:
            score = self._gumbel(log_mass)
            self._push(
                min(score, upper_bound)
                - math.log1p(math.exp(-abs(score - upper_bound))),
                region,
            )

    def _push(self, score: float, region: _SearchRegion) -> None:
        heapq.heappush(self._agenda, (-score, next(self._ties), region))

    def _pop(self) -> tuple[float, _SearchRegion]:
        neg_score, _, region = heapq.heappop(self._agenda)
        return -neg_score, region


def _log_mass(region: _SearchRegion) -> float:
    if region.tails is None:
        return region.log_prob
    remaining_prob = -math.expm1(region.tails.item(region.depth))
    return (
        region.log_prob + math.log(remaining_prob) if remaining_prob > 0 else -math.inf
    )


def search_all(
    lattice: Lattice, starts: Sequence[np.ndarray], seeds: Sequence[int], n_samples: int
) -> list[Search]:
    """Search a batch of texts until each has `n_samples` samples or runs out of paths."""
    searches = [Search(lattice, *args) for args in zip(starts, seeds, strict=True)]
    for _ in range(n_samples):
        requests = [
            (search, *request) for search in searches if (request := search.next_leg())
        ]
        if not requests:
            break
        active, nodes, keys = zip(*requests)
        bounds = arrays.lengths_to_bounds([len(text_nodes) for text_nodes in nodes])
        base_keys = np.array(keys, np.uint64) - bounds[:-1].view(np.uint64)
        unit_keys = np.repeat(base_keys, np.diff(bounds)) + np.arange(
            bounds[-1], dtype=np.uint64
        )
        edges, edge_bounds = lattice.descend(np.concatenate(nodes), unit_keys)
        for search, descent in zip(active, np.split(edges, edge_bounds[bounds[1:-1]])):
            search.complete(descent)
    return searches
