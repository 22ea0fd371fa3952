import itertools
from collections import Counter

from pyspark.sql import functions as F

from limnotrend.llm import exact_dedup, queries
from limnotrend.llm.exact_dedup import (
    drop_duplicates,
    mark_duplicates,
    assign_content_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    run_sql_statement,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def test_content_ids_stay_unique_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKET_BITS", 0)
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in itertools.product("ab", repeat=length)
    ]
    rows = list(enumerate(texts + [text.upper() for text in texts]))
    content_ids = dict(
        assign_content_ids(make_documents(spark, rows), block_bytes=2)
        .select("doc_id", "identity")
        .collect()
    )
    assert len(content_ids) == len(rows) and len(set(content_ids.values())) == len(
        texts
    )
    assert all(content_ids[i] == content_ids[i + len(texts)] for i in range(len(texts)))


def test_marks_and_drops_duplicates_in_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[-2][1]
    rows = EDGE_CASE_TEXTS + [
        (20, long_text.upper()),
        (21, long_text[:-1] + "!"),
        (22, "É"),
        (23, "é"),
        (None, "ONE"),
        (24, "one "),
    ]
    docs = make_documents(spark, rows)
    marked = mark_duplicates(docs, block_bytes=1 << 16).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -5, 6, 8, 21, 22, 23, 24)
    ]
    empty_pair = [(1, 2, 2, False), (2, 2, 2, True)]
    long_pair = [(7, 20, 2, False), (20, 20, 2, True)]
    tied_group = [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
    assert Counter(to_sorted_tuples(marked)) == Counter(
        singletons + empty_pair + long_pair + tied_group
    )

    deduplicated = drop_duplicates(docs, block_bytes=1 << 16)
    assert deduplicated.dtypes == docs.dtypes
    removed = Counter(rows) - Counter(
        to_sorted_tuples(deduplicated.select("doc_id", "text"))
    )
    assert removed == Counter([(1, None), (7, long_text), (4, "One"), (None, "ONE")])


def test_skewed_bucket_is_split_across_tasks(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'the same', string(id)) AS text"
    )
    blocks = exact_dedup._blocks(docs, 64, "doc_id", "text").withColumn(
        "bucket", F.xxhash64("content")
    )
    max_slice_size = (
        exact_dedup._split_skewed_buckets(blocks)
        .groupBy("bucket", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 1000
    assert dict(
        mark_duplicates(docs).where("kept").groupBy("group_size").count().collect()
    ) == {1: 3000, 3000: 1}


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    assert_same_rows(result, run_sql_statement("exact_duplicates", small_dir))
    blocks = exact_dedup._blocks(
        queries.read_input(spark, small_dir, "documents"), 2048, "doc_id", "text"
    )
    plans = get_executed_plan(result) + get_executed_plan(
        exact_dedup._encode_content(blocks, 0)
    )
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
