"""Word likelihoods under a unigram subword model, marginalized over all segmentations."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from crewlens.llm.tokenizer import read_vocabulary
from crewlens.llm.workers import segment_sums, utf8_bytes

WORD_START = "▁"
END = 0
NO_PIECE = -1


@dataclass(frozen=True)
class Subwords:
    """A fixed vocabulary of byte strings, where a leading space marks the start of a word.

    Piece 0 is empty and marks the end of a document. Every single byte is a piece, so any text
    can be segmented. `prior` holds the probabilities derived from the vocabulary's scores.
    """

    pieces: list[bytes]
    prior: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Subwords":
        """Load the vocabulary from a SentencePiece model.

        Unigram scores are log probabilities and are used directly. BPE scores are integer merge
        ranks, which are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        is_bpe = (scores == scores.round()).all()
        weights = (
            1 / (2 + np.abs(scores).clip(max=len(ids))) if is_bpe else np.exp(scores)
        )

        piece_weights = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], weights.min()
        )
        for i, weight in zip(ids, weights, strict=True):
            piece = model.id_to_piece(i).replace(WORD_START, " ").encode()
            if b" " not in piece[1:]:
                piece_weights[piece] = weight
        prior = np.array(list(piece_weights.values()))
        return cls(list(piece_weights), prior / prior.sum())

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The vocabulary trie, as an edge index and the piece id at each node.

        Edge i is keyed by 256 * parent + byte and points to node i + 1.
        """
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_nodes.append(node)
        node_to_piece = np.full(len(edges) + 1, NO_PIECE, np.int32)
        node_to_piece[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(list(edges)), node_to_piece

    def arcs(self, data: np.ndarray) -> np.ndarray:
        """Return the lattice arcs as a matrix of piece ids.

        Entry [k, i] is the piece of k + 1 bytes ending at byte i, or `NO_PIECE`.
        """
        edges, node_to_piece = self.trie
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        arcs_by_length = []
        while len(ends):
            nodes = edges.get_indexer(256 * nodes + data[ends]) + 1
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            arcs_by_length.append(np.full(len(data), NO_PIECE, np.int32))
            arcs_by_length[-1][ends] = node_to_piece[nodes]
            n_active = np.searchsorted(ends, len(data) - 1)
            ends = ends[:n_active] + 1
            nodes = nodes[:n_active]
        return np.array(arcs_by_length, np.int32, ndmin=2)


class Lattice:
    """A segmentation lattice for a batch of words, evaluated one byte position at a time.

    Every segmentation splits at the offsets that no piece crosses, so a word's probability
    factorizes over the spans between them. This keeps the iteration count low even for text
    without spaces. `forward` holds the log marginal probability of each prefix of each span.
    """

    def __init__(
        self, words: pa.Array, subwords: Subwords, log_probabilities: np.ndarray
    ):
        data, offsets = utf8_bytes(words)
        self._arcs = subwords.arcs(np.insert(data, offsets[:-1], ord(" ")))
        self._log_probabilities = np.append(log_probabilities, -np.inf)
        split_offsets = _find_split_offsets(self._arcs)
        self._word_bounds = np.searchsorted(
            split_offsets, offsets + np.arange(len(offsets))
        )
        lengths = np.diff(split_offsets)
        span_idx = np.arange(len(split_offsets) - 1)
        self._longest_first = np.argsort(-lengths, kind="stable")
        self._first_bytes = split_offsets[self._longest_first]
        self._longer_than = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._last_nodes = split_offsets[1:] + span_idx

        self.forward = np.zeros(lengths.sum() + len(lengths))
        for position in range(len(self._longer_than)):
            targets, _, _, path_scores = self._entering(position)
            max_scores = path_scores.max(axis=0)
            self.forward[targets] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    @property
    def log_likelihoods(self) -> np.ndarray:
        """The natural logarithm of each word's marginal probability."""
        return segment_sums(self.forward[self._last_nodes], self._word_bounds)

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under the posterior over segmentations."""
        piece_counts = np.zeros(len(self._log_probabilities))
        node_counts = np.zeros(len(self.forward))
        node_counts[self._last_nodes] = np.repeat(
            word_counts, np.diff(self._word_bounds)
        )
        for position in reversed(range(len(self._longer_than))):
            targets, sources, pieces, path_scores = self._entering(position)
            arc_counts = (
                np.exp(path_scores - self.forward[targets]) * node_counts[targets]
            )
            node_counts[sources] += arc_counts
            np.add.at(piece_counts, pieces.ravel(), arc_counts.ravel())
        return piece_counts[:-1]

    def _entering(self, position: int) -> tuple[np.ndarray, ...]:
        """Return the arcs ending at byte `position` of each span and their path log probabilities."""
        active_spans = slice(self._longer_than[position])
        byte_offsets = self._first_bytes[active_spans] + position
        targets = byte_offsets + self._longest_first[active_spans] + 1
        pieces = self._arcs[: position + 1].take(byte_offsets, axis=1)
        sources = targets - np.arange(1, len(pieces) + 1)[:, None]
        return (
            targets,
            sources,
            pieces,
            self.forward[sources] + self._log_probabilities[pieces],
        )


def _find_split_offsets(arcs: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no piece crosses, including the start and end of the data."""
    offsets = np.arange(arcs.shape[1])
    max_lookback = (
        (arcs != NO_PIECE) * np.arange(len(arcs), dtype=np.int16)[:, None]
    ).max(axis=0)
    earliest_start = np.minimum.accumulate((offsets - max_lookback)[::-1])[::-1]
    return np.append(offsets[earliest_start == offsets], len(offsets))
