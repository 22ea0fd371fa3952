"""Whole-word and character n-gram features for text classification.

Both are encoded as 64-bit integers. Each vocabulary feature has a learned embedding, and a word's
input vector is the sum of its feature embeddings. The n-grams give unseen words, such as new
inflections or compounds, vectors similar to those of related words.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from limnotrend.llm.ragged import (
    byte_lookup_table,
    flatten_binary_array,
    concat_ranges,
    split_words,
)

NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
# All non-alphanumeric ASCII characters.
_SEPARATORS = byte_lookup_table(byte for byte in range(128) if not chr(byte).isalnum())
# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_FRAGMENT_SHARE = 0.75
_COUNT_PARTITIONS = 8


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` words, each token's word ID (``running``), and text ``lengths``."""

    distinct: pa.Array
    running: np.ndarray
    lengths: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII punctuation and whitespace, lowercasing ASCII letters."""
    return TokenizedTexts(*split_words(texts, _SEPARATORS))


def extract_word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word_ids, features)`` arrays for whole words, then for each n-gram size.

    Words are padded with a space on each side to distinguish prefixes and suffixes from interior n-grams.
    """
    word_bytes, offsets = flatten_binary_array(words)
    lengths = np.diff(offsets)
    yield np.arange(len(words)), _hash_words(word_bytes, offsets)

    padded = np.insert(word_bytes, np.append(offsets[:-1], offsets[1:]), ord(" "))
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 2)
    ngrams = padded.astype(np.uint64)
    for length in range(2, max(NGRAM_SIZES) + 1):
        ngrams = ngrams[:-1]
        ngrams <<= np.uint64(8)
        ngrams |= padded[length - 1 :]
        if length in NGRAM_SIZES:
            within_word = word_ids[: len(ngrams)] == word_ids[length - 1 :]
            yield word_ids[: len(ngrams)][within_word], ngrams[within_word]


def _hash_words(word_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    indexed_bytes = (
        concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64) << np.uint64(8)
        | word_bytes
    )
    return np.add.reduceat(_mix_bits(indexed_bytes), offsets[:-1])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= _HASH_MULTIPLIER
    return values


def find_features(
    words: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and vocabulary index of every match in the sorted vocabulary, ordered by word ID."""
    shift = np.uint64(64 - _FILTER_BITS)
    bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
    bloom_filter[vocabulary * _HASH_MULTIPLIER >> shift] = True
    matches = []
    for word_ids, features in extract_word_features(words):
        candidates = np.flatnonzero(
            bloom_filter[(features * _HASH_MULTIPLIER >> shift).view(np.int64)]
        )
        vocab_indices = np.searchsorted(vocabulary, features[candidates]).clip(
            max=len(vocabulary) - 1
        )
        is_known = vocabulary[vocab_indices] == features[candidates]
        matches.append(
            np.stack([word_ids[candidates][is_known], vocab_indices[is_known]])
        )
    word_ids, vocab_indices = np.concatenate(matches, axis=1)
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], vocab_indices[order]


def select_vocabulary(
    tokens: TokenizedTexts,
    labels: np.ndarray,
    max_size: int,
    min_llr: float = 12,
    min_odds_ratio: float = 7,
    min_context_count: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features to embed and their log odds ratios for label 1.

    Selects features that are significantly more frequent under label 1. Words that occur at least
    ``min_context_count`` times are added as context, with an odds ratio of 1.

    A few hundred labelled texts are too few to learn an embedding for every word without overfitting.
    ``min_llr`` is the minimum log likelihood ratio against a feature being equally frequent in both
    classes. A word counts once per distinct pair of neighbours, so duplicate passages add nothing.
    """
    word_counts = _count_contexts(tokens, labels)
    pos_rate = (word_counts[0].sum() + 1) / (sum(word_counts).sum() + 2)

    candidates = []
    for features, positive, negative in _count_features(tokens.distinct, word_counts):
        total = positive + negative
        llr = sum(
            n * np.log(n.clip(1) / (total * p))
            for n, p in ((positive, pos_rate), (negative, 1 - pos_rate))
        )
        odds_ratio = (positive / pos_rate + 1) / (negative / (1 - pos_rate) + 1)
        selected = (llr >= min_llr) & (odds_ratio >= min_odds_ratio)
        candidates.append(
            (
                features[selected],
                positive[selected],
                llr[selected],
                odds_ratio[selected],
            )
        )
    features, positive, llr, odds_ratio = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    best = np.argsort(-llr, kind="stable")
    best = best[~_is_fragment(features, positive)[best]][:max_size]
    common = np.argsort(-sum(word_counts), kind="stable")[: max_size - len(best)]
    context = next(
        extract_word_features(
            tokens.distinct.take(common[sum(word_counts)[common] >= min_context_count])
        )
    )[1]
    vocabulary, first_indices = np.unique(
        np.append(features[best], context), return_index=True
    )
    return (
        vocabulary,
        np.log(np.append(odds_ratio[best], np.ones(len(context))))[first_indices],
    )


def _count_contexts(tokens: TokenizedTexts, labels: np.ndarray) -> list[np.ndarray]:
    """Count each word's distinct (previous, next) token pairs, for label 1 and then label 0."""
    word_ids = tokens.running.astype(np.uint32)
    is_positive = np.repeat(labels.astype(bool), tokens.lengths)
    contexts = _mix_bits(
        _mix_bits(_mix_bits(word_ids) + np.roll(word_ids, 1)) + np.roll(word_ids, -1)
    )
    deduped = (
        word_ids[mask][np.unique(contexts[mask], return_index=True)[1]]
        for mask in (is_positive, ~is_positive)
    )
    return [np.bincount(ids, minlength=len(tokens.distinct)) for ids in deduped]


def _count_features(
    words: pa.Array, word_counts: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield distinct features and their summed word counts, one partition at a time to limit sort memory."""
    for word_ids, features in extract_word_features(words):
        partition_ids = (features % np.uint64(_COUNT_PARTITIONS)).astype(np.uint8)
        for partition_id in range(_COUNT_PARTITIONS):
            indices = np.flatnonzero(partition_ids == partition_id)
            distinct, inverse = np.unique(features[indices], return_inverse=True)
            yield distinct, *(
                np.bincount(inverse, counts[word_ids[indices]])
                for counts in word_counts
            )


def _is_fragment(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flag n-grams that mostly occur inside one longer n-gram. They are redundant and would match unrelated words."""
    max_parent_counts = Counter()
    for ngram, count in zip(ngrams.tolist(), counts, strict=True):
        ngram_bytes = ngram.to_bytes(8).lstrip(b"\0")
        for fragment in map(int.from_bytes, (ngram_bytes[1:], ngram_bytes[:-1])):
            max_parent_counts[fragment] = max(max_parent_counts[fragment], count)
    return (
        np.array([max_parent_counts[ngram] for ngram in ngrams.tolist()])
        >= _FRAGMENT_SHARE * counts
    )
