"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word per worker."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from limnotrend.llm.ragged import (
    to_binary_array,
    byte_lookup_table,
    chunks,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_slices,
)

# The per-worker cache uses about 40 bytes per word, plus the bytes of unusually long words.
_MEMO_WORDS = 1_000_000
_CACHE_BYTES = 24 << 20
# The tokenizers library is fastest with a few dozen words per call.
_LIBRARY_CALL_BYTES = 1 << 10

_LETTERS = byte_lookup_table(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)
_WORD_ENDS = byte_lookup_table(b".,\n")
# Printable ASCII, plus UTF-8 lead bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = byte_lookup_table(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PROBE_TEXT = "It's a test,  of 1234 cuts.\n\nThe end...\nNew York\n  é\u00a0 x.y,z\n\n \tl'été. (A) b\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class WordTokenCache:
    """A word-level cache that produces the same ids as tokenizing full texts, several times faster.

    Tokenizers that pre-tokenize with a word pattern never merge across the space before a word, or across
    the period, comma or newline after one. Texts are split at those boundaries and each word's token ids
    are cached. If splitting changes the ids of a probe text, full texts are tokenized instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self._cuts_words = True
        split_ids = self.encode(pa.array([probe.encode()]))[0].tolist()
        self._cuts_words = (
            split_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _NON_WHITESPACE_BYTES[data[1:]]
            is_boundary[1:-1] |= _LETTERS[data[:-1]] & _WORD_ENDS[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any words that are not yet cached."""
        self._make_room()
        # Look up the cached words in the input rather than the reverse, to keep the hash table small.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._remember(new_words)
        return cache_indices

    def _remember(self, new_words: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        words = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        for span in iter_chunk_slices(
            np.diff(flatten_binary_array(new_words)[1]), _LIBRARY_CALL_BYTES
        ):
            encoded = self._tokenizer.encode(
                words[span], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, int), minlength=span.stop - span.start
                )
            )
        self._words = pa.concat_arrays(
            [self._words, new_words], pa.system_memory_pool()
        )
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(
            lengths, dtype=np.int32
        )

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits its limits. Common words appear early, so they stay cached."""
        while len(self._words) > _MEMO_WORDS or self._words.nbytes > _CACHE_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._lengths = (
                self._words[:n_retained],
                self._lengths[:n_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]


class Encoder:
    """A tokenizer for use inside tasks. Appends ``end_id`` to every document and adds no other special tokens.

    The tokenizer file is read once and broadcast, so executors need no local copy. The broadcast size depends
    on the vocabulary. With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, concatenated token ids and document offsets for each chunk."""
        for chunk in chunks(batches, "text"):
            ids, offsets = self._memo().encode(chunk["text"])
            terminated_ids = np.insert(
                ids.astype(self.id_type), offsets[1:], self.end_id
            )
            yield chunk["doc_id"], terminated_ids, offsets + np.arange(len(offsets))

    def _memo(self) -> WordTokenCache:
        """Get or create the cache. It is stored in the broadcast value, which a worker reuses across a stage's tasks."""
        state = self._shared.value
        if "memo" not in state:
            # A task has one core, but tokenizers would otherwise start a thread for every core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.encode_special_tokens = self._specials_as_text
            state["memo"] = WordTokenCache(tokenizer)
        return state["memo"]
