"""Score toxicity with a recurrent network trained on a bounded sample and applied to full texts."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import quote_column_name
from limnotrend.llm.corpus import (
    id_as_long,
    configure_arrow_batch_size,
    text_or_empty,
    select_utf8_documents,
)
from limnotrend.llm.ragged import chunks, release_memory
from limnotrend.llm.window_classifier import (
    ClassifierConfig,
    WindowClassifier,
    train_classifier,
)
from limnotrend.operators.joins import append

THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = 4000,
    max_bytes_per_label: int = 8 << 20,
    config: ClassifierConfig = ClassifierConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> WindowClassifier:
    """Train a classifier on documents that ``labels`` marks as toxic (1) or non-toxic (0). Text is the only feature.

    Sampling is by id hash, so it is deterministic. Each label contributes at most ``max_texts_per_label``
    untruncated texts, and no more are added once ``max_bytes_per_label`` is reached. Other label values
    and labels with no matching document are ignored. An id with both labels is treated as toxic.
    If either class is missing, the model predicts the smoothed toxic-class prior for every text, which
    is below the default threshold when there are no toxic examples.
    """
    doc_labels = labels.select(
        id_as_long(id_col).alias("doc_id"),
        F.col(quote_column_name(label_col)).cast("int").alias("label"),
    )
    texts = configure_arrow_batch_size(select_utf8_documents(docs, id_col, text_col))
    sample, prior = _sample_training_texts(
        texts, doc_labels, max_texts_per_label, max_bytes_per_label, config.seed
    )

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        buffer = io.BytesIO()
        model = train_classifier(
            examples["text"].combine_chunks(),
            examples["label"].to_numpy(),
            prior,
            config,
        )
        np.savez(buffer, vocabulary=model.vocabulary, **model.weights)
        release_memory()
        return pa.table({"arrays": [buffer.getvalue()]})

    # Train on an executor and collect only the model. An empty sample never invokes the UDF, so fall back to the driver.
    serialized_model = sample.groupBy().applyInArrow(
        train, "arrays binary"
    ).toArrow() or train(sample.limit(0).toArrow())
    arrays = dict(np.load(io.BytesIO(serialized_model["arrays"][0].as_py())))
    return WindowClassifier(config, arrays.pop("vocabulary"), arrays)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> tuple[DataFrame, float]:
    """Return the training sample and the smoothed toxic-class prior over all labelled documents."""
    labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labels = materialise(
        labels.join(texts.select("doc_id").distinct(), "doc_id"), "toxicity-labels"
    )
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    sampled_labels = append(
        labels.filter(f"label = {label}").orderBy(*sort_keys).limit(max_texts)
        for label in (0, 1)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = materialise(sample, "toxicity-sample")
    sizes = sample.select("doc_id", "label", F.length("text").alias("size"))
    bytes_before = F.sum("size").over(
        Window.partitionBy("label").orderBy(*sort_keys)
    ) - F.col("size")
    within_budget = sizes.withColumn("before", bytes_before).filter(
        F.col("before") < max_bytes
    )
    return sample.join(F.broadcast(within_budget), "doc_id", "semi"), (
        n_toxic + 0.1
    ) / (n_labelled + 1)


def score_toxicity(
    docs: DataFrame,
    model: WindowClassifier,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold) for each row.

    Every window is scored regardless of text length, and no shuffle is needed. Null texts and texts with no words
    are scored as a single neutral word. Duplicate rows get the same score. Empty input returns an empty DataFrame.
    """
    scored = configure_arrow_batch_size(docs).select(
        id_as_long(id_col).alias("doc_id"), _score(model, text_col).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: WindowClassifier,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below the threshold, preserving all input columns."""
    return configure_arrow_batch_size(docs).filter(_score(model, text_col) < threshold)


def _score(model: WindowClassifier, text_col: str) -> Column:
    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [model.probabilities(chunk["text"]) for chunk in text_chunks]
            )
        )

    return predict_toxicity(text_or_empty(text_col).cast("binary"))
