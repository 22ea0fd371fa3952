"""Tests for parsing edge-case and corrupt text files. All files, including the corrupt ones, are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from limnotrend.sources import text_files
from limnotrend.sources.text_files import (
    CsvFormat,
    read_csv_records,
    repair_split_records,
)
from tests.support import plain_readers
from tests.support.compare import to_sorted_tuples
from tests.support.deliveries import make_delivery_files

COLUMN_HEADERS = {"name": "Namn", "year": "År", "catch": "Fångst"}
COLUMN_TYPES = {"name": "string", "year": "int", "catch": "double"}


def make_numbered_files_df(spark, contents):
    return make_delivery_files(
        spark, {f"{index}.txt": content for index, content in enumerate(contents)}
    )


@pytest.mark.parametrize(
    ("encoding", "codec"),
    [
        ("UTF-8", "utf-8"),
        ("ISO-8859-1", "latin-1"),
        ("Windows-1252", "cp1252"),
        ("UTF-16LE", "utf-16-le"),
    ],
)
def test_decode_text_matches_python_codecs(spark, encoding, codec):
    def decode_or_none(content):
        try:
            return content.decode(codec)
        except UnicodeDecodeError:
            return None

    rng = random.Random(1)
    contents = [bytes([byte]) for byte in range(256)] + [
        b"",
        ("å’–😀" * 50_000).encode(codec, "ignore"),
    ]
    contents += [
        bytes(rng.choices(b"\x00a\x92\xa5\xc3\xd8\xdc", k=rng.randrange(7)))
        for _ in range(500)
    ]
    decoded_df = make_numbered_files_df(spark, contents).select(
        "file_id", text_files.decode_text(F.col("file_bytes"), encoding)
    )
    assert [text for _, text in to_sorted_tuples(decoded_df)] == list(
        map(decode_or_none, contents)
    )


def test_csv_records_are_numbered_and_cast_or_quarantined(spark):
    lines = [
        "\N{BOM}År,Namn,Fångst",
        '2001," a, ""b""\r\nc",1.5',
        "",
        "2002,short",
        "x,NA,1,2",
        "2003.5,,fel",
        " ",
    ]
    contents = ["\r\n".join(lines).encode(), b"Namn\nonly\n", b"Namn\n\xff\n", b""]
    records_df = read_csv_records(
        make_numbered_files_df(spark, contents),
        CsvFormat("UTF-8", COLUMN_HEADERS, COLUMN_TYPES),
    )
    assert to_sorted_tuples(records_df.drop("folder", "file_name")) == [
        (1, 1, ' a, "b"\r\nc', 2001, 1.5, None, None),
        (1, 2, None, None, None, "wrong_field_count", "2002,short"),
        (1, 3, None, None, None, "wrong_field_count", "x,NA,1,2"),
        (1, 4, None, None, None, None, None),
        (1, 5, None, None, None, "wrong_field_count", " "),
        (2, 1, "only", None, None, None, None),
        (3, None, None, None, None, "undecodable", None),
    ]


def test_padded_fields_are_trimmed_before_parsing(spark):
    content = ' Namn , År,Fångst\n  "½ km, ned " , 2001 , NA \n a  b ,, 0.0\n'.encode(
        "latin-1"
    )
    records_df = read_csv_records(
        make_numbered_files_df(spark, [content]),
        CsvFormat("ISO-8859-1", COLUMN_HEADERS, COLUMN_TYPES, trim=True),
    )
    assert to_sorted_tuples(records_df.select("record_no", *COLUMN_HEADERS)) == [
        (1, "½ km, ned", 2001, None),
        (2, "a  b", None, 0.0),
    ]


def test_csv_parsing_matches_csv_module_on_random_input(spark):
    rng = random.Random(2)
    tokens = ["x", "x", ",", ",", '"', '""', "\n", "\r\n", " "]
    contents = [
        ("a,b\n" + "".join(rng.choices(tokens, k=rng.randrange(25)))).encode()
        for _ in range(1500)
    ]
    contents.append(b'a,b\n"' + b'long ""text"", ' * 8000 + b'",x')
    csv_format = CsvFormat(
        "UTF-8", {"a": "a", "b": "b"}, {"a": "string", "b": "string"}
    )
    records_df = read_csv_records(
        make_numbered_files_df(spark, contents), csv_format
    ).filter("reason IS NULL")
    assert to_sorted_tuples(records_df.select("file_id", "record_no", "a", "b")) == [
        (file_id, record_no, fields["a"] or None, fields["b"] or None)
        for file_id, content in enumerate(contents, start=1)
        for record_no, fields in plain_readers.iter_csv_records(
            content, "utf-8", trim=False
        )
    ]


def test_repair_split_records_matches_sequential_reader(spark):
    rng = random.Random(3)
    lines = ["1\t2\t3", "4\t5", "6\t7", "8", "", "\t\t\t"]
    texts = [
        "\r\n".join(["a\tb\tc\t", *rng.choices(lines, k=rng.randrange(12))])
        for _ in range(400)
    ]
    contents = [
        text.encode("utf-16")
        for text in [*texts, "\n".join(["a\tb\tc", *rng.choices(lines, k=25_000)])]
    ]
    records_df = repair_split_records(make_numbered_files_df(spark, contents)).filter(
        "reason IS NULL"
    )
    assert to_sorted_tuples(
        records_df.select("file_id", "line_no", "repaired", "header", "fields")
    ) == [
        (file_id, *record)
        for file_id, content in enumerate(contents, start=1)
        for record in plain_readers.iter_tsv_records(content)
    ]


def test_text_exports_retain_rejected_records(spark):
    text = 'Provdatum\tStationsnamn\tpH\tSi\t\n2019-07-01\t "Å\nsjön \t7,5\t<2\n2019-13-01\t\t[6]\t3\ncut\tshort\n'
    contents = [text.encode("utf-16"), text.encode("utf-16")[:-1]]
    measurements_df = text_files.text_export_measurements(
        repair_split_records(make_numbered_files_df(spark, contents)), first_measure=3
    )
    assert to_sorted_tuples(measurements_df.drop("folder", "file_name")) == [
        (1, 2, 3, True, '"Åsjön', date(2019, 7, 1), "pH", 7.5, None, None),
        (1, 2, 4, True, '"Åsjön', date(2019, 7, 1), "Si", 1.0, None, None),
        (1, 4, 4, False, None, None, "Si", 3.0, None, None),
        (
            1,
            5,
            None,
            False,
            "short",
            None,
            None,
            None,
            "wrong_field_count",
            "cut\tshort",
        ),
        (2, None, None, False, None, None, None, None, "undecodable", None),
    ]
