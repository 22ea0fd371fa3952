import math

import numpy as np
import pytest

from limnotrend.llm import queries
from limnotrend.llm.forest import Forest
from limnotrend.llm.neighbours import build_index, search
from tests.llm.support import make_documents, read_table_rows
from tests.support.compare import to_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>"


def assert_close_to_brute_force(result, vectors, query_ids):
    results_by_query = result.toPandas().sort_values("rank").groupby("query_id")
    n_hits = 0
    assert set(results_by_query.groups) == set(query_ids)
    for query_id, rows in results_by_query:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        assert rows.score.tolist() == pytest.approx(
            [distances[vec_id] for vec_id in rows.vec_id], rel=1e-12
        )
        n_hits += len(set(sorted(distances, key=distances.get)[:10]) & set(rows.vec_id))
    assert n_hits >= 0.95 * 10 * len(query_ids)


def test_recall_on_random_vectors_across_shards_and_query_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(4000, 32)).astype("f").tolist())
    )
    vectors_df = make_documents(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, shard_values=32 * 1500)
    assert index.shards.count() == 4
    result = search(index, vectors_df.where("vec_id % 20 = 0"), block_queries=64)
    assert_close_to_brute_force(result, vectors, range(0, 4000, 20))


def test_queries_on_clustered_vectors_probe_few_cells(spark):
    rng = np.random.default_rng(1)
    clustered = np.repeat(10 * rng.normal(size=(40, 16)), 100, axis=0) + rng.normal(
        size=(4000, 16)
    )
    vectors = dict(enumerate(clustered.astype("f").tolist()))
    vectors_df = make_documents(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, shard_values=16 * 125, sample_values=16 * 2000)
    assert (
        index.shards.select("cell").distinct().count() == 32
        and index.router.n_visits <= 8
    )
    assert_close_to_brute_force(
        search(index, vectors_df.where("vec_id % 20 = 0")), vectors, range(0, 4000, 20)
    )


def test_forest_selects_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(5 * rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        size=(4000, 32)
    )
    forest = Forest.grow(vectors, 8, 32, rng)
    assert (np.sort(forest.members) == np.arange(4000)).all()
    assert (
        forest.candidates(
            vectors[0], forest.leaves_for_recall(10, 0.98, rng), 11
        ).mean()
        < 0.1
    )


def test_search_handles_edge_case_rows_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    duplicate_vectors = [(100 + i, [3.0, 5.0]) for i in range(300)]
    duplicate_ids = [(7, [0.0, 2.0]), (7, [0.0, 2.0]), (7, [0.0, 3.0])]
    other_dimension = [(8, [1.0]), (9, [3.0])]
    rows = [
        *enumerate(invalid_vectors),
        (None, [0.0, 1.0]),
        (6, [0.0, 1.0]),
        *duplicate_ids,
        *other_dimension,
        *duplicate_vectors,
    ]
    vectors_df = make_documents(spark, rows, SCHEMA)
    result = search(
        build_index(vectors_df, shard_values=200),
        vectors_df.where("vec_id < 10 OR vec_id = 101"),
        k=3,
    )
    assert [row for row in to_sorted_tuples(result) if row[0] != 7] == [
        *[(6, 1, 7, 1), (6, 2, 100, 5), (6, 3, 101, 5)],
        *[(8, 1, 9, 2), (9, 1, 8, 2)],
        *[(101, 1, 100, 0), (101, 2, 102, 0), (101, 3, 103, 0)],
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []


def test_query_is_close_to_brute_force(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert_close_to_brute_force(
        queries.nearest_neighbours(spark, small_dir), vectors, query_ids
    )
