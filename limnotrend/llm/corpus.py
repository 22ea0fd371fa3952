"""Shared Spark helpers for corpus operators: reading ID and text columns, and filtering rows by ``kept`` flags."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import quote_column_name
from limnotrend.llm.ragged import CHUNK_BYTES
from limnotrend.operators.joins import append, join_on

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# IDs may be null or duplicated, so rows are keyed by ID and text digest.
ROW_KEY = ["doc_id", "digest"]
_BITMAP_WORDS = 1 << 22
ARROW_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Leave headroom: a batch includes the row that exceeds the limit and should still fit in one chunk.
_BATCH_BYTES = CHUNK_BYTES * 15 // 16


def id_as_long(col_name: str) -> Column:
    """Cast an integer ID column to long."""
    return F.col(quote_column_name(col_name)).cast("long")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quote_column_name(col_name)).cast("string"), F.lit(""))


def select_utf8_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as UTF-8 bytes, avoiding name collisions with an operator's columns."""
    return docs.select(
        id_as_long(id_col).alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only. ASCII-only text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``n_folds`` equals ``fold``. Null IDs are in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % n_folds == fold, F.lit(False))


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to roughly ``CHUNK_BYTES`` and return ``df`` unchanged.

    Spark's default of 10,000 rows per batch suits narrow tables. A batch of documents is held in
    several off-heap copies, in both the JVM and Python. Spark reads the limit only at execution time,
    so it is left set on the session. It does not affect results, and an existing limit is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df


def filter_marked_documents(
    docs: DataFrame, marks: DataFrame, doc_id: Column, digest: Column
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each row key flagged as ``kept`` in ``marks``.

    ``marks`` has one row per row of ``docs``. A bounded-size bitmap acts as a Bloom filter, letting
    IDs that are definitely unaffected bypass the join with the marks. As a result, most texts are
    not shuffled until the number of removed rows reaches hundreds of millions.
    """
    key_counts = marks.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_rows"), F.bool_or("kept").alias("kept")
    )
    affected_keys = materialise(
        key_counts.filter("NOT kept OR n_rows > 1"), "removed-rows"
    )
    word_index = F.pmod(F.xxhash64("doc_id"), _BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bitmap = F.broadcast(
        affected_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    keyed = docs.select(
        F.struct("*").alias("row"), doc_id.alias("doc_id"), digest.alias("digest")
    )
    probed = keyed.withColumn("word", word_index).join(bitmap, "word", "left")
    is_unaffected = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) == 0

    result_dfs = [
        probed.filter(is_unaffected),
        join_on(probed.filter(~is_unaffected), affected_keys, ROW_KEY, "anti"),
    ]
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = join_on(
            probed.filter(~is_unaffected), duplicate_keys, ROW_KEY, "semi"
        )
        result_dfs.append(
            duplicates.groupBy(*ROW_KEY).agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return append(df.select("row") for df in result_dfs).select("row.*")
