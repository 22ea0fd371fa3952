"""Subword lattices that marginalise over all segmentations of a word in log space (Kudo 2018)."""

import dataclasses
import functools
import itertools
import math
import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from limnotrend.llm.ragged import flatten_binary_array, concat_ranges, iter_chunk_slices

_BATCH_BYTES = 128 << 10
# Sized so that a batch still fits in one block after a space is prepended to each word.
_BLOCK_BYTES = 2 * _BATCH_BYTES
# Matches pieces that can occur in a lowercased word with a single leading space.
_INTRA_WORD_PATTERN = re.compile(rb" | ?[^A-Z\x20\x09-\x0D]+")


@dataclasses.dataclass(frozen=True)
class PieceModel:
    """A unigram model in which pieces are sampled independently until the end-of-sequence (EOS) piece.

    Pieces are byte strings, and word-initial pieces have a leading space. Piece 0 is EOS. Every single byte
    is a piece, so any word can be segmented. Model size depends only on the vocabulary, not on the corpus.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "PieceModel":
        """Build a model from natural-log weights. EOS and unlisted single bytes default to the minimum score."""
        min_score = min(scores.values(), default=0.0)
        weights = {
            b"": min_score,
            **{bytes([byte]): min_score for byte in range(256)},
            **scores,
        }
        values = np.array(list(weights.values()), float)
        return cls(tuple(weights), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store only integer merge ranks,
        which are converted to weights using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace("\u2581", " ").encode()
            is_text = not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
            if is_text and _INTRA_WORD_PATTERN.fullmatch(piece):
                scores[piece] = processor.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {piece: -math.log(rank) for rank, piece in enumerate(ranked, 1)}
        return cls.from_scores(scores)

    def reweighted(self, counts: np.ndarray, prior_count: float) -> "PieceModel":
        """Return a model re-estimated from ``counts``, smoothed with ``prior_count`` pseudo-counts from this model."""
        weights = counts + prior_count * np.exp(self.log_probabilities)
        return PieceModel(self.pieces, np.log(weights / weights.sum()))

    @functools.cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's byte transition table and the piece id ending at each node. Node 1 is the root; 0 means none."""
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        transitions = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            transitions[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        node_to_piece = np.zeros(len(nodes) + 1, np.int32)
        node_to_piece[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return transitions, node_to_piece

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and id of every piece matching at any of ``starts``. ``data`` must end in a space."""
        transitions, node_to_piece = self._trie
        nodes = np.ones_like(starts)
        matches_by_length = []
        while len(starts):
            nodes = transitions[nodes, data[starts + len(matches_by_length)]]
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = node_to_piece[nodes]
            matches_by_length.append(
                (
                    starts[piece_ids > 0],
                    starts[piece_ids > 0] + (len(matches_by_length) + 1),
                    piece_ids[piece_ids > 0],
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_length, strict=True)))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over all its segmentations."""
        batch_slices = iter_chunk_slices(
            np.diff(flatten_binary_array(words)[1]), _BATCH_BYTES
        )
        return np.concatenate(
            [_Lattice(self, words[batch]).log_marginals for batch in batch_slices]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by ``counts``."""
        batch_slices = iter_chunk_slices(
            np.diff(flatten_binary_array(words)[1]), _BATCH_BYTES
        )
        return sum(
            _Lattice(self, words[batch]).expected_counts(counts[batch])
            for batch in batch_slices
        )


class _Edges(NamedTuple):
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray


class _Lattice:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries and edges are pieces.

    Edges are cached for one block of bytes at a time, keeping memory use low even for text without whitespace.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        word_bytes, offsets = flatten_binary_array(words)
        lengths = np.diff(offsets).astype(np.int32) + 1
        self._model = model
        self._data = np.insert(word_bytes, offsets, ord(" "))
        self._words = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self._blocks = range(0, len(self._words), _BLOCK_BYTES)
        self._held = {}
        depths = concat_ranges(np.zeros_like(lengths), lengths + 1).astype(np.int32)
        self._to_end = np.repeat(lengths, lengths + 1) - depths
        self._forward = np.where(depths == 0, 0.0, -np.inf)
        for edges in map(self._edges, self._blocks):
            _accumulate_path_weights(
                self._forward, edges.sources, edges.targets, edges.weights, depths
            )
        self.log_marginals = self._forward[self._to_end == 0]

    def expected_counts(self, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts from edge posteriors using the forward-backward algorithm."""
        backward = np.where(self._to_end == 0, 0.0, -np.inf)
        expected = np.zeros(len(self._model.pieces))
        for edges in map(self._edges, reversed(self._blocks)):
            _accumulate_path_weights(
                backward, edges.targets, edges.sources, edges.weights, self._to_end
            )
            log_joint = (
                self._forward[edges.sources] + edges.weights + backward[edges.targets]
            )
            posteriors = np.exp(log_joint - self.log_marginals[edges.words])
            expected += np.bincount(
                edges.pieces, posteriors * counts[edges.words], len(expected)
            )
        return expected

    def _edges(self, block_start: int) -> _Edges:
        if block_start not in self._held:
            positions = np.arange(
                block_start,
                min(block_start + _BLOCK_BYTES, len(self._words)),
                dtype=np.int32,
            )
            starts, stops, piece_ids = self._model.matches(self._data, positions)
            word_ids = self._words[starts]
            weights = self._model.log_probabilities[piece_ids]
            self._held = {
                block_start: _Edges(
                    word_ids, starts + word_ids, stops + word_ids, piece_ids, weights
                )
            }
        return self._held[block_start]


def _accumulate_path_weights(
    totals: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depths: np.ndarray,
) -> None:
    """Add paths over the given edges to ``totals``, the log weight of all paths from depth 0 to each node, in place.

    Each step is vectorised over all nodes at one depth, across all words. Sorting makes a node's incoming edges contiguous.
    """
    order = np.argsort(depths[targets] * np.int64(len(depths)) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[edge_offsets[:-1]]
    for start, stop in itertools.pairwise(
        np.flatnonzero(np.diff(depths[nodes], prepend=-1, append=-1)).tolist()
    ):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        level_nodes = nodes[start:stop]
        path_weights = np.logaddexp.reduceat(
            totals[sources[edges]] + weights[edges],
            edge_offsets[start:stop] - edges.start,
        )
        totals[level_nodes] = np.logaddexp(totals[level_nodes], path_weights)
