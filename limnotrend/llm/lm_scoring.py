"""Score texts by their likelihood under a subword unigram model, marginalised over all segmentations.

Pieces never cross word boundaries, so a text's log probability is the sum of those of its words and
the end-of-sequence (EOS) token. The forward algorithm therefore runs once per distinct word in the
corpus. The most common words are then looked up in a broadcast table of bounded size to avoid
join skew, and the remaining words are looked up with a join.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.llm.corpus import id_as_long, configure_arrow_batch_size, text_or_empty
from limnotrend.llm.lattice import PieceModel
from limnotrend.llm.ragged import chunks, split_words

_SMOOTHING = 0.5
_MAX_COMMON_WORD_BYTES = 64
_COUNT_BUFFER_BYTES = 24 << 20
_METRICS = ("n_known", "log_count", "score")
_PARTIAL_SUMS_SCHEMA = (
    "doc_id long, held_out boolean, n_words long, n_known double, log_count double, score double, "
    "rare array<struct<word: binary, n: long>>"
)


def count_corpus_words(texts: DataFrame) -> DataFrame:
    """Count each distinct ``word`` in all texts (``n_all``) and in those not ``held_out`` (``n_train``)."""
    partial_counts = texts.select("held_out", "text").mapInArrow(
        _count_words, "word binary, n_all long, n_train long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def adapt_model(
    prior: PieceModel,
    word_counts: DataFrame,
    n_texts: int,
    n_passes: int,
    prior_count: float,
) -> PieceModel:
    """Fit the piece weights to the training words by expectation maximisation.

    The prior provides the initial weights and contributes ``prior_count`` pseudo-counts.
    """
    model = prior
    train_words = word_counts.filter("n_train > 0").select("word", "n_train")
    for _ in range(n_passes):
        partial_counts = train_words.mapInArrow(
            functools.partial(_expected_counts, model), "piece long, n double"
        )
        piece_counts = (
            partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        )
        expected = np.bincount(
            piece_counts["piece"].to_numpy(),
            piece_counts["n"].to_numpy(),
            len(prior.pieces),
        )
        expected[0] = n_texts
        model = prior.reweighted(expected, prior_count)
    return model


def score_texts(
    docs: DataFrame,
    vocabulary: PieceModel,
    held_out: Column,
    n_passes: int = 2,
    prior_count: float = 1000.0,
    n_common_words: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one EOS token.
    ``score`` is the text's log10 probability; ``n_passes=0`` uses the vocabulary's scores unchanged.
    ``base_score`` is a baseline from a word unigram model with add-0.5 smoothing. The output also
    includes ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    A null or blank text has only the EOS token. Rows with null or duplicate ids are each counted and scored.
    Without training rows, the vocabulary's scores are unchanged and no token is known. Empty input returns no rows.
    """
    texts = configure_arrow_batch_size(docs).select(
        id_as_long(id_col).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    word_counts = materialise(count_corpus_words(texts), "word-counts")
    n_train_texts = texts.filter("NOT held_out").count()
    n_words, n_distinct = (
        word_counts.filter("n_train > 0").agg(F.sum("n_train"), F.count("*")).first()
    )
    model = adapt_model(vocabulary, word_counts, n_train_texts, n_passes, prior_count)
    text_metrics = _sum_word_metrics(
        texts,
        materialise(_compute_word_metrics(word_counts, model), "word-scores"),
        n_common_words,
    )

    train_tokens = (n_words or 0) + n_train_texts
    n_tokens = F.col("n_words") + 1
    log_total = math.log10(
        train_tokens + _SMOOTHING * (n_distinct + (n_train_texts > 0) + 1)
    )
    return text_metrics.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known").cast("long") + int(n_train_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(n_train_texts + _SMOOTHING)
            - n_tokens * log_total
        ).alias("base_score"),
        (F.col("score") + float(model.log_probabilities[0]) / math.log(10)).alias(
            "score"
        ),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts pre-aggregated across chunks, which is cheaper than sending each chunk's counts to Spark."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by("word", use_threads=False)
        return groups.aggregate([("n_all", "sum"), ("n_train", "sum")]).to_batches()

    buffer = []
    for chunk in chunks(batches, "text"):
        words, word_ids, lengths = split_words(chunk["text"])
        is_training = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), lengths
        )
        n_all, n_train = (
            np.bincount(ids, minlength=len(words))
            for ids in (word_ids, word_ids[is_training])
        )
        buffer.append(
            pa.record_batch({"word": words, "n_all": n_all, "n_train": n_train})
        )
        if sum(batch.nbytes for batch in buffer) > _COUNT_BUFFER_BYTES:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _expected_counts(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(model.pieces))
    for batch in batches:
        piece_counts += model.expected_counts(
            batch["word"], batch["n_train"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "n": piece_counts[piece_counts != 0]}
    )


def _compute_word_metrics(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    """Compute each word's per-occurrence contribution to the text metrics."""

    @F.arrow_udf("double")
    def log10_marginal(words: pa.Array) -> pa.Array:
        return pa.array(model.log_marginals(words) / math.log(10))

    n_train = F.col("n_train")
    metrics = [
        (n_train > 0).cast("double"),
        F.log10(n_train + _SMOOTHING),
        log10_marginal("word"),
    ]
    return word_counts.select(
        "word",
        "n_all",
        *[metric.alias(name) for name, metric in zip(_METRICS, metrics, strict=True)],
    )


def _sum_word_metrics(
    texts: DataFrame, word_metrics: DataFrame, n_common_words: int
) -> DataFrame:
    """Sum the word metrics for each text. Row ids are materialised to keep them stable across task retries."""
    common = texts.sparkSession.sparkContext.broadcast(
        _collect_common_words(word_metrics, n_common_words)
    )
    partial_sums = texts.mapInArrow(
        functools.partial(_sum_common_words, common), _PARTIAL_SUMS_SCHEMA
    )
    partial_sums = materialise(
        partial_sums.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_words = partial_sums.select("row", F.inline("rare")).join(word_metrics, "word")
    rare_sums = rare_words.groupBy("row").agg(
        *[F.sum(F.col("n") * F.col(name)).alias(f"rare_{name}") for name in _METRICS]
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) for name in _METRICS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)


def _collect_common_words(word_metrics: DataFrame, limit: int) -> pa.Table:
    """Collect the short words above a frequency cutoff, chosen so that at most ``limit`` are returned.

    The histogram is safe to collect because a corpus of n words has fewer than sqrt(2n) distinct counts.
    """
    short_words = word_metrics.filter(F.length("word") <= _MAX_COMMON_WORD_BYTES)
    histogram = (
        short_words.groupBy("n_all")
        .count()
        .toArrow()
        .sort_by([("n_all", "descending")])
    )
    excluded_counts = histogram["n_all"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return (
        short_words.filter(F.col("n_all") > int(excluded_counts.max(initial=0)))
        .drop("n_all")
        .toArrow()
        .combine_chunks()
    )


def _sum_common_words(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's metric sums over common words, along with its remaining words and their counts."""
    metrics = {name: np.append(common.value[name].to_numpy(), 0.0) for name in _METRICS}
    for chunk in chunks(batches, "text"):
        words, word_ids, lengths = split_words(chunk["text"])
        row_ids = np.repeat(np.arange(len(chunk)), lengths)
        common_indices = (
            pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy()[word_ids]
        )
        sums = {
            name: np.bincount(row_ids, values[common_indices], len(chunk)).astype(float)
            for name, values in metrics.items()
        }
        packed_keys, counts = np.unique(
            row_ids[common_indices < 0] << 32 | word_ids[common_indices < 0],
            return_counts=True,
        )
        rare_words = pa.record_batch(
            {"word": words.take(packed_keys & 0xFFFFFFFF), "n": counts}
        ).to_struct_array()
        rare_by_row = pa.ListArray.from_arrays(
            np.searchsorted(packed_keys >> 32, np.arange(len(chunk) + 1)), rare_words
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_words": lengths,
                **sums,
                "rare": rare_by_row,
            }
        )
