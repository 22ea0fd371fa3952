import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from limnotrend.llm import queries
from limnotrend.llm.packing import list_pieces, pack_sequences
from limnotrend.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, vocabulary_path("word_bpe_49k.json"), end_id=2)


def reference_packing(rows, sequence_length):
    """Pack documents sequentially and return the concatenated token IDs and the resulting document pieces."""
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    token_stream, pieces = [], []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(token_ids):
            sequence_id, offset = divmod(len(token_stream), sequence_length)
            piece = token_ids[start : start + sequence_length - offset]
            pieces.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(np.array(piece, "<u4")),
                    len(token_ids),
                    sequence_id,
                    offset,
                )
            )
            token_stream += piece
            start += len(piece)
    return token_stream, pieces


def collect_sorted(pieces):
    return [
        tuple(row)
        for row in sorted(
            pieces.collect(), key=lambda row: (row.sequence_id, row.offset)
        )
    ]


@pytest.mark.parametrize("length", [7, 4096, 1_000_003])
def test_sequences_and_boundaries_match_reference_packing(spark, encoder, length):
    rows = EDGE_CASE_TEXTS + [(100 + i, generate_text(i, i * 5)) for i in range(60)]
    expected_ids, expected_pieces = reference_packing(rows, length)
    packed = pack_sequences(make_documents(spark, rows), encoder, length, pad_id=9)
    sequences = sorted(packed.collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {(row.n_tokens, len(row.ids)) for row in sequences[:-1]} <= {
        (length, 4 * length)
    }
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert token_ids[: len(expected_ids)] == expected_ids and set(
        token_ids[len(expected_ids) :]
    ) <= {9}
    assert collect_sorted(list_pieces(packed)) == expected_pieces


@pytest.mark.parametrize(
    ("n_docs", "last"),
    [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2, 2, 2, 2]), (16, [2] * 8)],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, n_docs, last
):
    packed = pack_sequences(
        make_documents(spark, [(doc_id, None) for doc_id in range(n_docs)]),
        encoder,
        8,
        pad_id=9,
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(packed.collect())
    ] == [[2] * 8, last]


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        list_pieces(pack_sequences(make_documents(spark, []), encoder)).collect() == []
    )


def test_query_matches_reference_packing(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert (
        collect_sorted(queries.packed_pieces(spark, small_dir))
        == reference_packing(rows, 4096)[1]
    )
