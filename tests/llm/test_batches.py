"""Tests for the byte size limit on Arrow batches of documents sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from limnotrend.llm.corpus import (
    ARROW_BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)
from limnotrend.llm.ragged import CHUNK_BYTES

N_TEXTS, TEXT_BYTES = 300, 30_000


def long_texts(session):
    text = F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    return session.range(N_TEXTS, numPartitions=1).select(text.alias("text"))


def test_batches_fit_chunk_size_without_dropping_rows(spark):
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts = configure_arrow_batch_size(long_texts(spark.newSession()))
    row_counts = [row.n for row in texts.mapInArrow(count_rows, "n long").collect()]
    assert sum(row_counts) == N_TEXTS
    assert max(row_counts) * TEXT_BYTES <= CHUNK_BYTES


def test_batch_size_limit_applies_to_arrow_udfs(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = configure_arrow_batch_size(long_texts(spark.newSession()))
    assert (
        texts.select(get_batch_bytes("text").alias("size"))
        .agg(F.max("size"))
        .first()[0]
        <= CHUNK_BYTES
    )


def test_preserves_explicit_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(long_texts(session))
    assert session.conf.get(ARROW_BATCH_BYTES_CONFIG_KEY) == "32m"
