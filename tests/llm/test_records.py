import io
import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from limnotrend.llm import queries
from limnotrend.llm.records import (
    CorruptRecordError,
    fetch_records,
    frame,
    masked_checksum,
    read_frames,
    read_index,
    read_records,
    write_records,
)
from limnotrend.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    override_spark_conf,
    read_table_rows,
)
from tests.support.compare import to_sorted_tuples

ROWS = EDGE_CASE_TEXTS + [(1000 - i, generate_text(i, 30)) for i in range(60)]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "a set"
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_records(make_documents(spark, ROWS), str(path), encoder)
    return path


def test_frame_matches_documented_layout():
    # The CRC-32 of "123456789" is 0xCBF43926; masking (rotate, then add the offset) gives 0x14D082C0.
    assert masked_checksum(b"123456789") == bytes.fromhex("c082d014")
    length = bytes.fromhex("0e00000000000000")
    payload = bytes.fromhex("0700000000000000 01 02 0201 0000")
    assert frame(7, np.array([258, 0], "<u2")) == length + masked_checksum(
        length
    ) + payload + masked_checksum(payload)


def test_detects_corruption_and_truncation_at_every_byte():
    valid_frame = frame(7, np.array([70_000, 0], "<u4"))
    assert [
        (doc_id, token_ids.tolist())
        for doc_id, token_ids in read_frames(io.BytesIO(valid_frame))
    ] == [(7, [70_000, 0])]
    # These frames are corrupted on purpose.
    bit_flipped = [
        valid_frame[:i] + bytes([valid_frame[i] ^ 1]) + valid_frame[i + 1 :]
        for i in range(len(valid_frame))
    ]
    for corrupt_frame in bit_flipped + [
        valid_frame[:i] for i in range(1, len(valid_frame))
    ]:
        with pytest.raises(CorruptRecordError):
            list(read_frames(io.BytesIO(corrupt_frame)))


def test_record_files_contain_all_rows_in_id_order(folder, ids_of):
    paths = sorted((folder / "records").iterdir())
    actual = [
        (doc_id, tuple(token_ids))
        for path in paths
        for doc_id, token_ids in read_frames(io.BytesIO(path.read_bytes()))
    ]
    assert len(paths) > 4
    assert Counter(actual) == Counter((doc_id, ids_of(text)) for doc_id, text in ROWS)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]


def test_shuffled_reads_return_same_records_in_seeded_order(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert [row.start for row in unshuffled] == [
        0,
        *itertools.accumulate(row.n_tokens for row in unshuffled[:-1]),
    ]
    assert shuffled == same_seed != other_seed != unshuffled
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_fetches_single_record_via_index(spark, folder, ids_of):
    (record,) = fetch_records(
        read_index(spark, str(folder)).filter("doc_id = 990"), str(folder)
    ).collect()
    assert tuple(np.frombuffer(record.ids, "<u4")) == ids_of(generate_text(10, 30))


def test_existing_dataset_is_not_overwritten(spark, encoder, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(make_documents(spark, [(1, "new")]), str(folder), encoder)


def test_read_fails_on_truncated_record_file(spark, encoder, tmp_path):
    write_records(make_documents(spark, [(1, "some text")]), str(tmp_path), encoder)
    (tmp_path / "records" / "part-00000.records").write_bytes(b"")
    with pytest.raises(PythonException, match="shorter than its index"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, encoder, tmp_path):
    write_records(make_documents(spark, []), str(tmp_path), encoder)
    assert read_records(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenization(spark, small_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_sorted_tuples(queries.token_records(spark, small_dir)) == expected
