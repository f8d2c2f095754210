"""Segmentation lattice over a SentencePiece vocabulary, with Viterbi and n-best decoding.

A forward Viterbi pass computes the best score from the start of a text to each position. A backward
A* search uses that score as an exact heuristic, so it yields complete paths in descending score order
with no wasted expansion (Nagata, 1994; Kudo, "Subword Regularization", 2018).
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_CODE_BITS = 21
_END_OF_TEXT = (1 << _CODE_BITS) - 1
_UNKNOWN_PENALTY = 10
_SCORE_SCALE = 1 << 16
_MIN_VECTORIZED_TEXTS = 12
_NODE_BATCH_SIZE = 1 << 14
_LOSSLESS_PROBE = "  ﬁ\tA  b\n\U000e0041 "


class Vocabulary:
    """Pieces and log probabilities of a SentencePiece model with byte fallback and no normalization.

    Unigram models store log probabilities. BPE models store only merge ranks, so their probabilities
    are derived from Zipf's law. Scores are rounded to a binary fraction so that sums are exact.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        if model.decode(model.encode(_LOSSLESS_PROBE)) != _LOSSLESS_PROBE:
            raise ValueError(f"{model_path} normalises text or lacks byte fallback")
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            n: model.id_to_piece(n).replace("▁", " ")
            for n in ids
            if not any(check(n) for check in special_checks)
        }
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        self.unknown_id = model.unk_id()
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        piece_bytes = {n: piece.encode() for n, piece in pieces.items()}
        piece_bytes |= {n: bytes([byte]) for byte, n in enumerate(self.byte_ids)}
        self.spellings = pa.array([piece_bytes.get(n, b"") for n in ids], pa.binary())
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        self.joinable[
            *zip(*{pair for piece in piece_bytes.values() for pair in pairwise(piece)})
        ] = True

        piece_scores = np.array([model.get_score(n) for n in pieces])
        if (piece_scores == piece_scores.round()).all():
            zipf = 1 / np.arange(1, len(pieces) + 1)
            piece_scores = np.log(zipf / zipf.sum())
        # The extra last entry is the score of a missing edge, whose id is -1.
        self.scores = np.full(len(ids) + 1, -np.inf)
        self.scores[list(pieces)] = np.round(piece_scores * _SCORE_SCALE) / _SCORE_SCALE
        self.scores[self.unknown_id] = (
            self.scores[list(pieces)].min() - _UNKNOWN_PENALTY
        )
        self._index_prefixes(pieces)

    def _index_prefixes(self, pieces: dict[int, str]) -> None:
        """Build a trie in which ``branches`` maps (node, code point) to a child node. The root is -1."""
        prefixes = dict.fromkeys(
            piece[: n + 1] for piece in pieces.values() for n in range(len(piece))
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.branches = pd.Index(
            [nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]) for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces.values()]] = list(pieces)
        self.longest = max(map(len, pieces.values()))


class Lattice:
    """Concatenated lattices for a batch of texts. A text of n characters has n + 1 consecutive nodes."""

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str]):
        self._vocabulary = vocabulary
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._ends = np.cumsum(lengths + 1) - 1
        self._starts = self._ends - lengths
        self._codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self._codes[self._ends] = _END_OF_TEXT
        self._find_edges()
        self._run_forward(lengths)

    def _find_edges(self) -> None:
        """Set ``_edges[node, n]`` to the id of the piece of n + 1 characters ending at the node, or -1."""
        vocabulary = self._vocabulary
        self._edges = np.full((len(self._codes), vocabulary.longest), -1, np.int32)
        nodes = np.arange(len(self._codes))
        trie_nodes = np.full(len(self._codes), -1)
        for column in range(vocabulary.longest):
            trie_nodes = vocabulary.branches.get_indexer(
                trie_nodes << _CODE_BITS | self._codes[nodes]
            )
            nodes = nodes[trie_nodes >= 0] + 1
            trie_nodes = trie_nodes[trie_nodes >= 0]
            self._edges[nodes, column] = vocabulary.piece_at[trie_nodes]
        self._edges[self._edges[:, 0] < 0, 0] = vocabulary.unknown_id
        self._edges[self._starts, 0] = -1

    def _run_forward(self, lengths: np.ndarray) -> None:
        """Compute the top two Viterbi scores at each node, vectorized across texts."""
        self._best, self._second = np.zeros(len(self._codes)), np.full(
            len(self._codes), -np.inf
        )
        self._steps = np.zeros(len(self._codes), np.int64)
        nodes, offset = self._starts, 0
        while np.count_nonzero(active := lengths > offset) >= _MIN_VECTORIZED_TEXTS:
            nodes = nodes[active] + 1
            lengths = lengths[active]
            offset = offset + 1
            edge_scores = self._vocabulary.scores[self._edges[nodes, :offset]]
            path_scores = (
                self._best[nodes[:, None] - 1 - np.arange(edge_scores.shape[1])]
                + edge_scores
            )
            best_index = np.arange(len(nodes)), path_scores.argmax(axis=1)
            self._best[nodes], self._steps[nodes] = (
                path_scores[best_index],
                best_index[1] + 1,
            )
            path_scores[best_index] = (
                self._second[nodes - self._steps[nodes]] + edge_scores[best_index]
            )
            self._second[nodes] = path_scores.max(axis=1)
        for node, remaining in zip(nodes[active] + 1, lengths[active] - offset):
            for start in range(node, node + remaining, _NODE_BATCH_SIZE):
                self._advance_alone(
                    start, min(start + _NODE_BATCH_SIZE, node + remaining)
                )

    def _advance_alone(self, start: int, stop: int) -> None:
        """Run a scalar forward pass over part of one text, when too few remain to be worth vectorizing."""
        lookback = slice(max(0, start - self._vocabulary.longest), start)
        best = self._best[lookback].tolist()
        second = self._second[lookback].tolist()
        steps = []
        for edge_scores in self._vocabulary.scores[self._edges[start:stop]].tolist():
            best_score, second_score, step = -inf, -inf, 0
            for length, edge_score in enumerate(edge_scores[: len(best)], 1):
                path_score = best[-length] + edge_score
                if path_score > best_score:
                    best_score, second_score, step = (
                        path_score,
                        max(best_score, second[-length] + edge_score),
                        length,
                    )
                elif path_score > second_score:
                    second_score = path_score
            best.append(best_score)
            second.append(second_score)
            steps.append(step)
        self._best[start:stop], self._second[start:stop] = (
            best[-len(steps) :],
            second[-len(steps) :],
        )
        self._steps[start:stop] = steps

    @property
    def scores(self) -> np.ndarray:
        """The score of each text's best path."""
        return self._best[self._ends]

    @property
    def margins(self) -> np.ndarray:
        """The score gap between each text's two best paths, or infinity if it has only one path."""
        return self.scores - self._second[self._ends]

    def _spelt(self, piece_id: int, node: int) -> list[int]:
        """Return an edge's token ids: its piece id, or byte fallback ids for an unknown character."""
        if piece_id != self._vocabulary.unknown_id:
            return [piece_id]
        return [
            self._vocabulary.byte_ids[byte]
            for byte in chr(self._codes[node - 1]).encode()
        ]

    def best_paths(self) -> pa.ListArray:
        """Return the token ids of each text's best path."""
        on_path = np.zeros(len(self._codes), bool)
        cursors = self._ends
        while len(cursors := cursors[self._steps[cursors] > 0]):
            on_path[cursors] = True
            cursors = cursors - self._steps[cursors]
        nodes = np.flatnonzero(on_path)
        piece_ids = self._edges[nodes, self._steps[nodes] - 1]
        is_unknown = piece_ids == self._vocabulary.unknown_id
        fallbacks = [
            self._spelt(self._vocabulary.unknown_id, node) for node in nodes[is_unknown]
        ]
        token_counts = np.ones(len(nodes), np.int64)
        token_counts[is_unknown] = list(map(len, fallbacks))
        ids = np.repeat(piece_ids, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = [
            byte_id for fallback in fallbacks for byte_id in fallback
        ]
        offsets = np.searchsorted(
            np.repeat(nodes, token_counts), np.append(self._starts, len(self._codes))
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def ranked_paths(
        self, first: int, last: int, n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield (score, token ids per text) for the ``n_best`` paths spanning texts ``first`` through ``last``.

        The heuristic is exact, so the priority queue needs only as many entries as there are paths
        left to yield, regardless of text length.
        """
        base = int(self._starts[first])
        end = int(self._ends[last])
        starts = set((self._starts[first : last + 1] - base).tolist())
        previous_text_scores = np.zeros(end + 1 - base)
        previous_text_scores[self._starts[first + 1 : last + 1] - base] = self._best[
            self._ends[first:last]
        ]
        forward_scores = (
            self._best[base : end + 1] + np.cumsum(previous_text_scores)
        ).tolist()

        # Break ties in favor of the path closest to the start, so they cannot widen the search.
        counter = count()
        queue = [(-forward_scores[-1], end - base, next(counter), 0.0, None)]
        while queue:
            priority, node, _, backward_score, path = queue.pop(0)
            if node == 0:
                n_best -= 1
                yield backward_score, self._unwound(path)
            elif node in starts:
                insort(
                    queue,
                    (
                        priority,
                        node - 1,
                        next(counter),
                        backward_score,
                        (None, None, path),
                    ),
                )
            else:
                for length, piece_id in enumerate(self._edges[base + node].tolist(), 1):
                    if piece_id >= 0:
                        score = backward_score + self._vocabulary.scores.item(piece_id)
                        prev_node = node - length
                        new_path = (piece_id, base + node, path)
                        insort(
                            queue,
                            (
                                -forward_scores[prev_node] - score,
                                prev_node,
                                next(counter),
                                score,
                                new_path,
                            ),
                        )
            del queue[n_best:]

    def _unwound(self, path: tuple | None) -> list[list[int]]:
        ids_by_text = [[]]
        while path:
            piece_id, node, path = path
            if piece_id is None:
                ids_by_text.append([])
            else:
                ids_by_text[-1] += self._spelt(piece_id, node)
        return ids_by_text
