"""Build the lattice of all possible segmentations of texts under a SentencePiece model.

If a byte pair appears in no piece, no piece can span it. Texts are split at these boundaries into
*units*, mostly words, that can be segmented independently. A lattice is built once per unique unit.
"""

import math
import random
from bisect import bisect
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from meterlake.llm import arrays

UNIT_END = -1

_SPACE_MARK = "▁"
_ROOT = 1
# Units are processed together in vectorized steps. The few that exceed this limit, such as long
# runs of one letter, are finished sequentially, which is faster at that point.
_VECTOR_STEPS = 2048
# The byte length of a UTF-8 character, determined by the high nibble of its first byte.
_CHAR_BYTES = np.repeat([1] * 12 + [2, 2, 3, 4], 16)


class Lattice(NamedTuple):
    """A segmentation lattice whose nodes are byte positions.

    A node's outgoing edges run from `first_edge` to `last_edge`, inclusive. `log_prob` is an edge's
    log-probability given its node, and `upto` is the cumulative probability over that node's edges.
    """

    first_edge: np.ndarray
    last_edge: np.ndarray
    piece: np.ndarray
    target: np.ndarray
    log_prob: np.ndarray
    upto: np.ndarray

    def descend(
        self, nodes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its unit, using `keys` as random seeds.

        Return the concatenated edges and the bounds of each path.
        """
        path_ids = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.int64)
        steps = []
        while len(path_ids) and len(steps) < _VECTOR_STEPS:
            keys = arrays.mix64(keys)
            draws = (keys >> np.uint64(11)).view(np.int64) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.upto[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.upto[edges[pending]]]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != UNIT_END)
            path_ids = path_ids[active]
            nodes = nodes[active]
            keys = keys[active]
        tails = list(map(self._descend_singly, nodes.tolist(), keys.tolist()))
        lengths[path_ids] += np.fromiter(map(len, tails), np.int64)
        bounds = arrays.lengths_to_bounds(lengths)
        path_edges = np.empty(bounds[-1], np.int64)
        for end, tail in zip(bounds[path_ids + 1], tails):
            path_edges[end - len(tail) : end] = tail
        for step, (path_ids, edges) in enumerate(steps):
            path_edges[bounds[path_ids] + step] = edges
        return path_edges, bounds

    def _descend_singly(self, node: int, key: int) -> np.ndarray:
        rand = random.Random(key).random
        cum_probs = memoryview(self.upto)
        edges = []
        while node != UNIT_END:
            edge = bisect(
                cum_probs, rand(), self.first_edge.item(node), self.last_edge.item(node)
            )
            edges.append(edge)
            node = self.target.item(edge)
        return np.array(edges, np.int64)


class Vocabulary:
    """Pieces indexed by id, with a nibble trie over the pieces that have a score.

    Out-of-vocabulary characters fall back to `byte_ids`, or to `unknown_id` if there are none.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        unknown_id: int,
    ) -> None:
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.scores = np.full(len(piece_bytes), min(scores.values()) - 10.0)
        self.scores[list(scores)] = list(scores.values())
        self._fallback_ids = np.array(byte_ids or [unknown_id] * 256)
        self._fallback_bytes = np.ones(256, np.int64) if byte_ids else _CHAR_BYTES
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        transitions, terminals = {}, {}
        for piece_id in scores:
            piece, state = piece_bytes[piece_id], _ROOT
            for pair in zip(piece, piece[1:]):
                self._joined[pair] = True
            for byte in piece:
                for nibble in divmod(byte, 16):
                    state = transitions.setdefault(
                        16 * state + nibble, len(transitions) + _ROOT + 1
                    )
            terminals[state] = piece_id
        self._trie = np.zeros(16 * (len(transitions) + _ROOT + 1), np.int32)
        self._trie[list(transitions)] = list(transitions.values())
        self._piece_at = np.full(len(transitions) + _ROOT + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def lattice(
        self, texts: pa.Array, alpha: float
    ) -> tuple[Lattice, list[np.ndarray]]:
        """Return the lattice for `texts` and the start nodes of each text's units.

        A segmentation's probability is proportional to exp(alpha * the sum of its piece scores).
        """
        data, bounds = arrays.flatten(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel().take(
            data[:-1].astype(np.int64) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        units, codes = arrays.distinct(arrays.to_binary_array(data, split_points))
        unit_data, unit_bounds = arrays.flatten(units)
        starts = np.split(
            unit_bounds[codes], np.searchsorted(split_points, bounds[1:-1])
        )
        return self._weigh(unit_data, unit_bounds, alpha), starts

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of `ids` delimited by `bounds` to bytes."""
        data, piece_bounds = arrays.flatten(self.spellings.take(ids))
        return arrays.to_binary_array(data, piece_bounds[bounds])

    def _matches(self, data: np.ndarray, remaining: np.ndarray) -> list[tuple]:
        """Return edges in (nodes, pieces, lengths) groups, longest first and fallbacks last.

        Nodes are unique within each group.
        """
        nodes = np.arange(len(data))
        states = np.full(len(data), _ROOT, np.int32)
        in_vocab, groups = np.zeros(len(data), bool), []
        while len(nodes):
            length = len(groups) + 1
            byte = data[nodes + (length - 1)]
            states = self._trie.take(
                16 * self._trie.take(16 * states + (byte >> 4)) + (byte & 15)
            )
            pieces = self._piece_at.take(states)
            hits = np.flatnonzero(pieces >= 0)
            matched_nodes = nodes[hits]
            groups.append((matched_nodes, pieces[hits], length))
            in_vocab[matched_nodes[_CHAR_BYTES[data[matched_nodes]] == length]] = True
            active = np.flatnonzero((states > 0) & (remaining[nodes] > length))
            nodes, states = nodes[active], states[active]
        oov = np.flatnonzero(~in_vocab)
        fallback = (oov, self._fallback_ids[data[oov]], self._fallback_bytes[data[oov]])
        return [*reversed(groups), fallback]

    def _weigh(self, data: np.ndarray, bounds: np.ndarray, alpha: float) -> Lattice:
        """Build the lattice and compute its edge probabilities with the backward algorithm.

        Nodes at the same distance from the end of their unit are processed as one batch.
        """
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        groups = self._matches(data, remaining)
        degree = np.bincount(
            np.concatenate([group[0] for group in groups]), minlength=len(data)
        )
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        edge_bounds = arrays.lengths_to_bounds(degree[order])
        first_edge = np.empty(len(data), np.int64)
        first_edge[order] = edge_bounds[:-1]

        last_edge = first_edge - 1
        piece = np.empty(edge_bounds[-1], np.int32)
        target = np.empty(edge_bounds[-1], np.int64)
        for nodes, pieces, lengths in groups:
            edges = last_edge[nodes] = last_edge[nodes] + 1
            piece[edges] = pieces
            target[edges] = np.where(
                remaining[nodes] > lengths, nodes + lengths, UNIT_END
            )

        log_prob = alpha * self.scores.take(piece)
        log_beta = np.zeros(len(data) + 1)
        n_batched = np.count_nonzero(remaining <= _VECTOR_STEPS)
        level_bounds = arrays.run_bounds(remaining[order[:n_batched]]).tolist()
        for start, stop in zip(level_bounds, level_bounds[1:]):
            nodes = order[start:stop]
            edges = slice(edge_bounds[start], edge_bounds[stop])
            weights = log_prob[edges] + log_beta[target[edges]]
            log_beta[nodes] = np.logaddexp.reduceat(
                weights, edge_bounds[start:stop] - edges.start
            )
        _backward_pass_sequential(
            *map(
                memoryview,
                (
                    order[n_batched:],
                    edge_bounds[n_batched:],
                    log_prob,
                    target,
                    log_beta,
                ),
            )
        )
        log_prob += log_beta[target]
        log_prob -= np.repeat(log_beta[order], degree[order])

        cum_probs = np.exp(log_prob)
        edges = first_edge
        end_edges = last_edge
        while len(edges):
            active = np.flatnonzero(edges + 1 < end_edges)
            edges = edges[active] + 1
            end_edges = end_edges[active]
            cum_probs[edges] += cum_probs[edges - 1]
        cum_probs[last_edge] = np.inf
        return Lattice(first_edge, last_edge, piece, target, log_prob, cum_probs)


def _backward_pass_sequential(
    nodes: memoryview,
    bounds: memoryview,
    score: memoryview,
    target: memoryview,
    log_beta: memoryview,
) -> None:
    """Fill in the backward score `log_beta` for each node from its edges, delimited by `bounds`."""
    for node, start, stop in zip(nodes, bounds, bounds[1:]):
        weights = [score[edge] + log_beta[target[edge]] for edge in range(start, stop)]
        max_weight = max(weights)
        log_beta[node] = max_weight + math.log(
            sum([math.exp(w - max_weight) for w in weights])
        )


class PieceModel:
    """A SentencePiece model's normalizer and vocabulary, scored by log-probability.

    Unigram scores are already log-probabilities. BPE models have only integer merge ranks and list
    their pieces in rank order, so positions are converted to probabilities using Zipf's law.
    """

    def __init__(self, proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=proto)
        piece_bytes, scores, byte_ids = [], {}, {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[piece_bytes[-1]] = piece_id
            elif (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
                scores[piece_id] = model.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = dict(zip(scores, np.log(zipf / zipf.sum())))
        ordered_byte_ids = [piece_id for _, piece_id in sorted(byte_ids.items())]
        self.vocabulary = Vocabulary(
            piece_bytes, scores, ordered_byte_ids, model.unk_id()
        )
        self._added_prefix = b" " if self.normalize("a").startswith(" ") else b""

    def normalize(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARK, " ")

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each sequence of `ids` delimited by `bounds`. Invalid UTF-8 becomes U+FFFD."""
        raw_texts = self.vocabulary.spell(ids, bounds).to_numpy(zero_copy_only=False)
        return [
            raw.removeprefix(self._added_prefix).decode(errors="replace")
            for raw in raw_texts
        ]
