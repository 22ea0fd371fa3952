"""Store token ids as length-delimited binary records, with a separate index for random access.

A record set has this directory layout::

    records/part-00000.records   frames, sorted by ascending doc_id within and across files
    index/                       Parquet: the shard, byte offset and size of every frame
    shards/                      Parquet: per-file totals; written last, so it acts as a completion marker

All numbers are little-endian. A frame consists of the payload length (8 bytes), the length checksum
(4), the payload, and the payload checksum (4). A payload consists of the doc_id (8), a non-null flag for
it (1), the bytes per token id (1), and the token ids. Checksums are CRC-32, masked by a rotation and
an addition, because plain CRCs are weak on data that itself contains CRCs.
"""

import functools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnotrend.llm.corpus import configure_arrow_batch_size, select_utf8_documents
from limnotrend.llm.ragged import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from limnotrend.llm.tokenizing import Encoder
from limnotrend.sources import folders

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
# The constant that common record formats add to the rotated CRC.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, shard int, byte_offset long, n_bytes long, tokens_before long, n_tokens long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, masked by rotating right 15 bits and adding a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a frame."""
    payload = (
        struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )
    length_prefix = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [
            length_prefix,
            masked_checksum(length_prefix),
            payload,
            masked_checksum(payload),
        ]
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the doc_id and token ids of each frame until end of stream. Requires neither the index nor Spark."""
    while length_prefix := stream.read(_LENGTH_BYTES):
        if stream.read(_CHECKSUM_BYTES) != masked_checksum(length_prefix):
            raise CorruptRecordError(
                "The length of a record does not match its checksum."
            )
        payload = stream.read(int.from_bytes(length_prefix, "little"))
        if stream.read(_CHECKSUM_BYTES) != masked_checksum(payload):
            raise CorruptRecordError(
                "The payload of a record does not match its checksum."
            )
        doc_id, has_id, itemsize = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload, f"<u{itemsize}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        )


def write_records(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write one record per row to a new directory, which must be accessible to both Spark and PyArrow.

    Null text is treated as empty and produces only the end token. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Empty input produces an empty record set.

    The texts are range-partitioned in a single shuffle. Each task streams its partition to a temporary
    file and renames it on completion. A retried task writes the same bytes, so retries are idempotent.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    texts = configure_arrow_batch_size(
        select_utf8_documents(docs, id_col, text_col)
    ).withColumn("tie", F.xxhash64("text"))
    sorted_texts = (
        texts.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    sorted_texts.mapInArrow(
        functools.partial(_write_shard, folder, encoder), _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{folder}/shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's file location, ``n_tokens`` and global token offset (``start``)."""
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "first_token")
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .join(shards, "shard")
    )
    start = F.col("first_token") + F.col("tokens_before")
    return index.select(
        "doc_id", "shard", "byte_offset", "n_bytes", "n_tokens", start.alias("start")
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries, preserving their order and validating checksums.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    fetch = functools.partial(
        _fetch_record_batches, folders.qualify_path(entries.sparkSession, folder)
    )
    return entries.select("shard", "byte_offset", "n_bytes", "start").mapInArrow(
        fetch, _RECORD_SCHEMA
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in write order, or in a random order seeded by ``shuffle_seed``. Only the index is sorted."""
    sort_keys = (
        [F.col("start")]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "start"), F.col("start")]
    )
    n_partitions = max(spark.read.parquet(f"{folder}/shards").count(), 1)
    entries = (
        read_index(spark, folder)
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return fetch_records(entries, folder)


def _resolve_records_path(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{folder}/records".replace("s3a://", "s3://", 1), safe=":/@")
    )


def _shard_name(shard: int) -> str:
    return f"part-{shard:05d}.records"


def _write_shard(
    folder: str, encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to its shard file and yield their index entries."""
    fs, records_dir = _resolve_records_path(folder)
    shard = TaskContext.get().partitionId()
    n_bytes = 0
    n_tokens = 0
    temp_path = f"{records_dir}/.{uuid.uuid4().hex}.unfinished"
    fs.create_dir(records_dir)
    with fs.open_output_stream(temp_path) as stream:
        for doc_ids, ids, token_offsets in encoder.encode(batches):
            frames = list(
                map(frame, doc_ids.to_pylist(), np.split(ids, token_offsets[1:-1]))
            )
            stream.write(b"".join(frames))
            byte_offsets = lengths_to_offsets(list(map(len, frames)))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": np.full(len(frames), shard, np.int32),
                    "byte_offset": n_bytes + byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "tokens_before": n_tokens + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )
            n_bytes, n_tokens = n_bytes + byte_offsets[-1], n_tokens + token_offsets[-1]
    fs.move(temp_path, f"{records_dir}/{_shard_name(shard)}")


def _fetch_record_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the records for batches of index entries, coalescing contiguous byte ranges into a single read."""
    fs, records_dir = _resolve_records_path(folder)
    open_shard = functools.lru_cache(64)(
        lambda shard: fs.open_input_file(f"{records_dir}/{_shard_name(shard)}")
    )
    for batch in batches:
        for span in iter_chunk_slices(batch["n_bytes"].to_numpy(), CHUNK_BYTES):
            shards, offsets, sizes, starts = (
                column.to_numpy() for column in batch[span].columns
            )
            is_new_range = (np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1])
            range_starts = np.flatnonzero(np.concatenate([[True], is_new_range]))
            records = []
            for range_start, size in zip(
                range_starts, np.add.reduceat(sizes, range_starts), strict=True
            ):
                records += read_frames(
                    pa.BufferReader(
                        open_shard(shards[range_start]).read_at(
                            size, offsets[range_start]
                        )
                    )
                )
            if len(records) != len(starts):
                raise CorruptRecordError(
                    "A record file is shorter than its index says."
                )
            doc_ids, ids = zip(*records, strict=True)
            lengths = np.fromiter(map(len, ids), np.int64)
            uint32_ids = to_binary_array(
                np.concatenate(ids, dtype="<u4"), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": uint32_ids,
                }
            )
