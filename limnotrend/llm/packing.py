"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenizes each partition and materialises it as runs of consecutive documents. Prefix sums
over the partition token counts give each run its global offset, and the second pass splits it. Sequences
contained in one run are built locally. Only the fragments at run boundaries are shuffled and merged.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.llm.corpus import configure_arrow_batch_size, select_utf8_documents
from limnotrend.llm.ragged import to_binary_array, lengths_to_offsets, iter_chunk_slices
from limnotrend.llm.tokenizing import Encoder

ID_BYTES = 4
_SEQUENCES_PER_RUN = 64
# By default, Parquet buffers 100 runs before its first page size check, then compresses them all at once off-heap.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_RUN_SCHEMA = (
    "partition int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "ids binary, head binary, tail binary"
)
_PIECE_SCHEMA = (
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
)
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    length: int = 4096,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sequence: zero-based ``sequence_id``, unpadded ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. ``pieces`` records the document boundaries: each
    piece sits at ``offset`` in the sequence and covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``,
    beginning at token index ``start``. Only the last sequence can be short. It is padded to full
    length unless its token count is a power of two.

    Documents are packed in input order, so sort or shuffle ``docs`` first to control it. Rows with
    null or duplicate ids are included. Null text is treated as empty and produces only the end token.
    Long documents span as many sequences as needed. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError(f"A sequence must hold at least one token, not {length}.")
    tokenize = functools.partial(_tokenize_runs, encoder, length)
    texts = configure_arrow_batch_size(select_utf8_documents(docs, id_col, text_col))
    runs = materialise(
        texts.mapInArrow(tokenize, _RUN_SCHEMA),
        "token-runs",
        _LARGE_VALUE_PARQUET_OPTIONS,
    )
    layout_args = (_broadcast_partition_offsets(runs), encoder.id_type, length)
    full_sequences = runs.drop("head", "tail").mapInArrow(
        functools.partial(_extract_full_sequences, *layout_args), _SEQUENCE_SCHEMA
    )
    fragments = runs.drop("ids").mapInArrow(
        functools.partial(_extract_boundary_fragments, *layout_args), _SEQUENCE_SCHEMA
    )
    return full_sequences.unionByName(_merge_fragments(fragments, length, pad_id))


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pieces`` into one row per piece, with the CRC-32 of its token ids."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.substring(
        "ids",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    checksum = F.crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _tokenize_runs(
    encoder: Encoder, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run. ``head`` and ``tail`` duplicate its boundary tokens so readers can skip ``ids``."""
    partition_id = TaskContext.get().partitionId()
    tokens_before = 0
    for doc_ids, chunk_ids, offsets in encoder.encode(batches):
        lengths = np.diff(offsets)
        for span in iter_chunk_slices(lengths, _SEQUENCES_PER_RUN * length):
            ids = chunk_ids[offsets[span.start] : offsets[span.stop]]
            yield pa.record_batch(
                {
                    "partition": pa.array([partition_id], pa.int32()),
                    "before": [tokens_before],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, span.stop - span.start], doc_ids[span]
                    ),
                    "lengths": [lengths[span]],
                    "ids": [ids.tobytes()],
                    "head": [ids[:length].tobytes()],
                    "tail": [ids[-length:].tobytes()],
                }
            )
            tokens_before += len(ids)


def _broadcast_partition_offsets(runs: DataFrame) -> Broadcast:
    """Broadcast the global token offset of each partition (eight bytes per first-pass task)."""
    totals = dict(runs.groupBy("partition").agg(F.sum("n_tokens")).collect())
    ordered_totals = [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ]
    return runs.sparkSession.sparkContext.broadcast(lengths_to_offsets(ordered_totals))


def _iter_runs_with_offsets(
    offsets: Broadcast, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each run with four global offsets: its start, the start and stop of its full sequences, and its stop."""
    for batch in batches:
        for run in batch.to_struct_array():
            start = int(offsets.value[run["partition"].as_py()]) + run["before"].as_py()
            stop = start + run["n_tokens"].as_py()
            aligned_start = min(start + -start % length, stop)
            yield run, start, aligned_start, max(
                stop - stop % length, aligned_start
            ), stop


def _extract_full_sequences(
    offsets: Broadcast,
    id_type: np.dtype,
    length: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for run, start, aligned_start, aligned_stop, _ in _iter_runs_with_offsets(
        offsets, length, batches
    ):
        if aligned_start < aligned_stop:
            ids = np.frombuffer(run["ids"].as_buffer(), id_type)
            yield _split_into_sequences(
                run,
                start,
                aligned_start,
                ids[aligned_start - start : aligned_stop - start],
                length,
            )


def _extract_boundary_fragments(
    offsets: Broadcast,
    id_type: np.dtype,
    length: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for run, start, aligned_start, aligned_stop, stop in _iter_runs_with_offsets(
        offsets, length, batches
    ):
        head, tail = (
            np.frombuffer(run[name].as_buffer(), id_type) for name in ("head", "tail")
        )
        if start < aligned_start:
            yield _split_into_sequences(
                run, start, start, head[: aligned_start - start], length
            )
        if aligned_stop < stop:
            yield _split_into_sequences(
                run, start, aligned_stop, tail[aligned_stop - stop :], length
            )


def _split_into_sequences(
    run: pa.StructScalar, run_start: int, start: int, ids: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split a slice of a run's token ids, beginning at global offset ``start``, into full or partial sequences."""
    stop = start + len(ids)
    doc_lengths = run["lengths"].values.to_numpy()
    doc_starts = run_start + lengths_to_offsets(doc_lengths)
    sequence_bounds = np.arange(start - start % length, stop + length, length).clip(
        start, stop
    )
    piece_bounds = np.union1d(sequence_bounds, doc_starts.clip(start, stop))
    doc_indices = np.searchsorted(doc_starts, piece_bounds[:-1], "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": run["doc_ids"].values.take(doc_indices),
            "start": piece_bounds[:-1] - doc_starts[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "offset": piece_bounds[:-1] % length,
        }
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_bounds[:-1] // length,
            "n_tokens": np.diff(sequence_bounds),
            "ids": to_binary_array(ids.astype("<u4"), sequence_bounds - start),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, sequence_bounds), pieces.to_struct_array()
            ),
        }
    )


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Merge the fragments of sequences that span runs. Each group has at most one fragment per token."""
    parts = F.sort_array(
        F.collect_list(
            F.struct(F.col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")
        )
    )
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )
