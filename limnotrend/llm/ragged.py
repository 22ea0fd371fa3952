"""Ragged array helpers for use inside tasks. Variable-length rows are stored as a flat array plus row offsets."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text processed per chunk. Working memory is tens of times larger.
CHUNK_BYTES = 2 << 20

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_chunk_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths sum to at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, which are measured in elements, not bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for span in iter_chunk_slices(
            np.diff(flatten_binary_array(batch[column])[1]), max_bytes
        ):
            yield batch[span]
            release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Allocators would otherwise retain it for the lifetime of the worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split the texts on separator bytes.

    Returns the distinct words, the dictionary index of each word occurrence, and the word count of each text.
    """
    data, offsets = flatten_binary_array(texts)
    is_word_byte = ~separators[data]
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = _LOWERCASE_TABLE[data[is_word_byte]]
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets)),
    )
