"""Detect near duplicates by clustering SimHash fingerprints (Charikar 2002) linked by small Hamming distances."""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.llm.anchors import link_fingerprints
from limnotrend.llm.corpus import (
    ROW_KEY,
    sha256_digest,
    id_as_long,
    configure_arrow_batch_size,
    filter_marked_documents,
    text_or_empty,
    select_utf8_documents,
)
from limnotrend.operators.components import connected_components
from limnotrend.operators.joins import skew_lookup_join, with_group_aggregates

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_FINGERPRINT_SCHEMA = "doc_id long, digest binary, fingerprint long"


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words)),
        itertools.repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hash_batch := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    a group. Its ``component_id`` is its smallest id, and that row is marked ``kept``. Null ids sort last,
    ties go to the smaller digest, and exact duplicates of the kept row are also marked ``kept``. Null
    and blank texts have fingerprint 0, which is linked like any other. Empty input returns an empty DataFrame.

    Fingerprints are deduplicated before the search, so identical texts add no search cost.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    texts = select_utf8_documents(docs, id_col, text_col).withColumn(
        "digest", sha256_digest(F.col("text"))
    )
    add_fingerprints = functools.partial(_add_fingerprints, shingle_words)
    fingerprints = materialise(
        configure_arrow_batch_size(texts).mapInArrow(
            add_fingerprints, _FINGERPRINT_SCHEMA
        ),
        "simhash",
    )

    edges = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = materialise(
        connected_components(edges).select("member", "group_id"), "simhash-groups"
    )
    grouped = skew_lookup_join(fingerprints, components, {"fingerprint": "member"})
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "fingerprint"))

    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *ROW_KEY)
    aggregates = F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    marked = with_group_aggregates(grouped, ["group_id"], *aggregates)
    is_kept = (sort_key == F.col("first")).alias("kept")
    return marked.select(
        *ROW_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group found by ``mark_near_duplicates``, preserving all input columns."""
    marked = mark_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    return filter_marked_documents(
        docs, marked, id_as_long(id_col), sha256_digest(text_or_empty(text_col))
    )


def _add_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield batch.select(ROW_KEY).append_column("fingerprint", fingerprints)
