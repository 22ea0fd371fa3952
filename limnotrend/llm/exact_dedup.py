"""Exact deduplication by block naming (Karp, Miller and Rosenberg 1972). Uses only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted and assigned rank-based content IDs ("names").
Adjacent IDs are then repeatedly paired, sorted and encoded until one ID remains per text. IDs come from
comparing contents, so two texts share an ID if and only if they are equal. Hashing only selects the
bucket in which a value is sorted. The texts are shuffled once; all later shuffles carry integers.
"""

import itertools
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise, get_shuffle_partition_count
from limnotrend.functions.expressions import let
from limnotrend.llm.corpus import (
    ROW_KEY,
    sha256_digest,
    fold_case,
    id_as_long,
    filter_marked_documents,
    text_or_empty,
)
from limnotrend.operators.joins import append, with_group_aggregates

# A content ID packs the level, the bucket and the rank within that bucket into one long.
_BUCKET_BITS = 24
_RANK_BITS = 32
_MIN_SLICE_ROWS = 100


def assign_content_ids(
    docs: DataFrame,
    block_bytes: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each text's integer content ID as ``identity``, with ``doc_id``, ``digest`` and row count ``n_rows``.

    Texts are compared after ASCII lowercasing. IDs depend on the set of texts, not on its partitioning.
    """
    if block_bytes < 1:
        raise ValueError(f"A block must hold at least one byte, not {block_bytes}.")
    blocks = _blocks(docs, block_bytes, id_col, text_col)
    result_dfs = []
    for level in itertools.count():
        pairs = materialise(
            _pair_adjacent_ids(_encode_content(blocks, level)), "block-names"
        )
        is_complete = F.col("n_blocks") <= 2**level
        result_dfs.append(
            pairs.filter(is_complete).select(
                *ROW_KEY, "n_rows", F.col("content.left").alias("identity")
            )
        )
        blocks = pairs.filter(~is_complete)
        if blocks.isEmpty():
            return append(result_dfs)


def mark_duplicates(
    docs: DataFrame,
    block_bytes: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``identity``, ``keep_id``, ``group_size`` and ``kept`` for every input row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group keeps
    the row with the largest ID. Null IDs rank lowest, and only one row is kept on a tie. ``digest`` is
    the SHA-256 of the lowercased text. Empty input produces empty output.
    """
    aggregates = F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    grouped = with_group_aggregates(
        assign_content_ids(docs, block_bytes, id_col, text_col),
        ["identity"],
        *aggregates,
    )
    exploded = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return exploded.select(
        *ROW_KEY, "identity", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_duplicates(
    docs: DataFrame,
    block_bytes: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``mark_duplicates`` keeps with all columns unchanged."""
    marks = mark_duplicates(docs, block_bytes, id_col, text_col)
    return filter_marked_documents(
        docs,
        marks,
        id_as_long(id_col),
        sha256_digest(fold_case(text_or_empty(text_col))),
    )


def _blocks(docs: DataFrame, block_bytes: int, id_col: str, text_col: str) -> DataFrame:
    """Explode each text into one row per block. The last block may be short; empty text yields one empty block."""

    def count_blocks(data: Column) -> Column:
        return F.greatest(F.ceil(F.length(data) / block_bytes), F.lit(1)).cast("int")

    def split_blocks(data: Column) -> Column:
        indices = F.sequence(F.lit(0), count_blocks(data) - 1)
        return F.transform(
            indices, lambda i: F.substring(data, i * block_bytes + 1, block_bytes)
        )

    texts = docs.select(
        id_as_long(id_col).alias("doc_id"),
        fold_case(text_or_empty(text_col)).cast("binary").alias("data"),
    )
    data = F.col("data")
    block_arrays = texts.select(
        "doc_id",
        sha256_digest(data).alias("digest"),
        count_blocks(data).alias("n_blocks"),
        let(data, split_blocks).alias("blocks"),
    )
    n_rows = F.lit(1).cast("long").alias("n_rows")
    return block_arrays.select(
        *ROW_KEY,
        "n_blocks",
        n_rows,
        F.posexplode_outer("blocks").alias("position", "content"),
    )


def _encode_content(blocks: DataFrame, level: int) -> DataFrame:
    """Replace each block's ``content`` with its content ID, in the ``name`` column."""
    salted = _split_skewed_buckets(
        blocks.withColumn("bucket", F.pmod(F.xxhash64("content"), 1 << _BUCKET_BITS))
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket", "slice").orderBy("content"))
    content_id = (
        F.shiftleft(F.col("bucket") + (level << _BUCKET_BITS), _RANK_BITS) + rank
    )
    encoded = salted.select(
        *ROW_KEY, "n_blocks", "n_rows", "position", content_id.alias("name")
    )
    return encoded.filter(F.col("position").isNotNull())


def _split_skewed_buckets(blocks: DataFrame) -> DataFrame:
    """Salt skewed buckets into several slices so that different tasks can sort them.

    Each slice also gets a placeholder row with a null position for every distinct content value in its
    bucket. All slices therefore rank the same values and assign the same IDs.
    """
    skewed_buckets = _find_skewed_buckets(blocks)
    if not skewed_buckets:
        return blocks.withColumn("slice", F.lit(0))
    bucket_array = F.from_json(
        F.lit(json.dumps(skewed_buckets)), "array<struct<bucket: long, n_slices: int>>"
    )
    slice_counts = F.broadcast(
        blocks.sparkSession.range(1).select(F.inline(bucket_array))
    )
    salt = F.coalesce(
        F.pmod(F.hash(*ROW_KEY, "position", F.spark_partition_id()), "n_slices"),
        F.lit(0),
    )
    salted = blocks.join(slice_counts, "bucket", "left").withColumn("slice", salt)
    distinct_contents = (
        blocks.join(slice_counts, "bucket")
        .select("bucket", "n_slices", "content")
        .distinct()
    )
    placeholders = distinct_contents.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    return salted.unionByName(placeholders, allowMissingColumns=True)


def _find_skewed_buckets(blocks: DataFrame) -> list[dict[str, int]]:
    """Return buckets with more rows than the average shuffle partition. There are fewer of these than partitions."""
    n_partitions = get_shuffle_partition_count(blocks.sparkSession)
    top_counts = dict(
        blocks.rollup("bucket").count().orderBy(F.desc("count")).take(n_partitions + 1)
    )
    threshold = max(top_counts.pop(None, 0) / n_partitions, _MIN_SLICE_ROWS)
    return [
        {"bucket": bucket, "n_slices": math.ceil(n / threshold)}
        for bucket, n in top_counts.items()
        if n > threshold
    ]


def _pair_adjacent_ids(encoded: DataFrame) -> DataFrame:
    """Pair adjacent content IDs to form the next level's blocks. With an odd count, the last is paired with null."""
    indexed = encoded.withColumns(
        {"is_left": F.col("position") % 2 == 0, "position": F.shiftright("position", 1)}
    )
    is_left = F.col("is_left")
    content_id = F.col("name")
    pair = F.struct(
        F.max(F.when(is_left, content_id)).alias("left"),
        F.max(F.when(~is_left, content_id)).alias("right"),
    )
    n_rows = F.sum(F.when(is_left, F.col("n_rows")))
    return indexed.groupBy(*ROW_KEY, "n_blocks", "position").agg(
        n_rows.alias("n_rows"), pair.alias("content")
    )
