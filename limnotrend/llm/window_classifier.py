"""A recurrent classifier for variable-length texts that max-pools scores over overlapping sliding windows.

Labels apply to whole texts, so training uses multiple-instance learning. Each step scores all windows
in a batch and backpropagates through each text's top-scoring window, which is the gradient of the max.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from limnotrend.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from limnotrend.llm.ragged import lengths_to_offsets, concat_ranges
from limnotrend.llm.word_inputs import (
    TokenizedTexts,
    select_vocabulary,
    find_features,
    tokenize_texts,
)

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters. Windows of ``width`` words start every ``stride`` words."""

    width: int = 48
    stride: int = 40
    max_vocabulary: int = 50_000
    n_inputs: int = 8
    n_units: int = 8
    n_steps: int = 200
    texts_per_step: int = 48
    learning_rate: float = 0.02
    dropout: float = 0.2
    context_shrinkage: float = 0.3
    seed: int = 0


class _Windows:
    """Sliding windows over tokenized texts. Each text has at least one, and the last ends at its final token."""

    def __init__(
        self, tokens: TokenizedTexts, vocabulary: np.ndarray, config: ClassifierConfig
    ):
        self._width = config.width
        word_ids, self.features = find_features(tokens.distinct, vocabulary)
        known_ids, self._first_features, self._owners = np.unique(
            word_ids, return_index=True, return_inverse=True
        )
        self._scale = np.bincount(self._owners)[:, None].astype(np.float32) ** -0.5
        # Word vector 0 is all zeros and is reserved for padding and words with no in-vocabulary feature.
        vector_indices = np.zeros(len(tokens.distinct), np.int32)
        vector_indices[known_ids] = 1 + np.arange(len(known_ids))
        self._rows = np.append(vector_indices[tokens.running], np.int32(0))

        last_starts = (tokens.lengths - config.width).clip(0)
        self.counts = 1 + -(-last_starts // config.stride)
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        text_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        starts = np.minimum(
            (np.arange(len(text_ids)) - self.firsts[text_ids]) * config.stride,
            last_starts[text_ids],
        )
        self._starts = lengths_to_offsets(tokens.lengths)[text_ids] + starts
        self._lengths = tokens.lengths[text_ids]

    def word_vectors(self, embedding: np.ndarray) -> np.ndarray:
        """Sum each known word's feature embeddings and divide by the square root of its feature count."""
        sums = (
            np.add.reduceat(embedding[self.features], self._first_features)
            * self._scale
        )
        return np.concatenate(
            [np.zeros((1, embedding.shape[1]), embedding.dtype), sums]
        )

    def embedding_gradient(
        self, embedding: np.ndarray, window_ids: np.ndarray, input_grads: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the input gradients of the given windows to the feature embeddings."""
        word_grads = np.zeros(
            (len(self._scale) + 1, embedding.shape[1]), embedding.dtype
        )
        np.add.at(word_grads, self._words(window_ids)[0], input_grads.mT)
        gradient = np.zeros_like(embedding)
        np.add.at(gradient, self.features, (word_grads[1:] * self._scale)[self._owners])
        return gradient

    def _words(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word vector indices and sequence mask. An empty text counts as one unknown word."""
        steps = np.arange(self._width)[:, None]
        mask = steps < self._lengths[window_ids]
        return self._rows[
            np.where(mask, self._starts[window_ids] + steps, -1)
        ], mask | (steps == 0)

    def run(
        self,
        weights: Weights,
        vectors: np.ndarray,
        window_ids: np.ndarray,
        learning: bool = False,
    ) -> ForwardPass:
        """Run a forward pass over the given windows."""
        vector_indices, mask = self._words(window_ids)
        return ForwardPass(
            weights,
            np.ascontiguousarray(vectors.take(vector_indices, axis=0).mT),
            mask,
            learning,
        )

    def highest(
        self, weights: Weights, vectors: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows of the given texts and return each text's top-scoring window and its logit."""
        window_ids = concat_ranges(self.firsts[text_ids], self.counts[text_ids])
        batches = np.array_split(window_ids, -(-len(window_ids) // _WINDOW_BATCH_SIZE))
        logits = np.concatenate(
            [self.run(weights, vectors, batch).logits for batch in batches]
        )
        order = np.lexsort(
            [-logits, np.repeat(np.arange(len(text_ids)), self.counts[text_ids])]
        )
        best = order[lengths_to_offsets(self.counts[text_ids])[:-1]]
        return window_ids[best], logits[best]


@dataclass(frozen=True)
class WindowClassifier:
    """A trained classifier. Its size is bounded by the config, at about 40 bytes per vocabulary feature."""

    design: ClassifierConfig
    vocabulary: np.ndarray
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each UTF-8 text."""
        windows = _Windows(tokenize_texts(texts), self.vocabulary, self.design)
        vectors = windows.word_vectors(self.weights["embedding"])
        return sigmoid(
            windows.highest(self.weights, vectors, np.arange(len(texts)))[1].astype(
                float
            )
        )


def train_classifier(
    texts: pa.Array, labels: np.ndarray, prior: float, config: ClassifierConfig
) -> WindowClassifier:
    """Train on UTF-8 texts labelled 0 or 1. ``prior`` is the fraction of label 1 among the texts to be scored.

    Each step samples a class-balanced batch and reweights it by the prior. If either class has no
    examples, training is skipped and the model predicts the prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    tokens = tokenize_texts(texts)
    vocabulary, log_odds_ratios = select_vocabulary(
        tokens, labels, config.max_vocabulary
    )
    weights = init_weights(config.n_inputs, config.n_units, rng)
    weights["offset"] += np.log(prior / (1 - prior))
    # Initialise all embeddings along one direction so that learning from one feature transfers to rare ones.
    weights["embedding"] = np.outer(
        log_odds_ratios / 10, rng.normal(size=config.n_inputs)
    ).astype(np.float32)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    windows = _Windows(tokens, vocabulary, config)
    optimiser = Adam(weights)
    for step in range(config.n_steps if all(map(len, class_indices)) else 0):
        batch = np.concatenate(
            [
                rng.choice(indices, config.texts_per_step // 2)
                for indices in class_indices
            ]
        )
        dropout_mask = (
            rng.random((len(vocabulary), 1)) >= config.dropout
        ) / np.float32(1 - config.dropout)
        vectors = windows.word_vectors(weights["embedding"] * dropout_mask)
        top_windows = windows.highest(weights, vectors, batch)[0]
        result = windows.run(weights, vectors, top_windows, learning=True)
        sample_weights = np.where(labels[batch], prior, 1 - prior) * 2 / len(batch)
        logit_grads = (sigmoid(result.logits) - labels[batch]) * sample_weights
        grads, input_grads = result.gradients(logit_grads.astype(np.float32))
        grads["embedding"] = (
            windows.embedding_gradient(weights["embedding"], top_windows, input_grads)
            * dropout_mask
        )
        learning_rate = config.learning_rate * (1 - step / config.n_steps)
        optimiser.step(grads, learning_rate)
        # Soft-threshold the context word embeddings so that only those with consistent gradients stay non-zero.
        shrinkage = (
            config.context_shrinkage * learning_rate * (log_odds_ratios == 0)[:, None]
        )
        weights["embedding"] -= weights["embedding"].clip(-shrinkage, shrinkage)
    return WindowClassifier(config, vocabulary, weights)
