"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

A routing tree, built on a bounded sample, partitions the space into cells. Each cell maps to one shard,
or several if it is large, and each shard has its own forest. Blocks of queries are routed to their
highest-priority cells and search the forests there. Candidates from the probed leaves are ranked by
exact distance, and Spark merges the per-shard top-k results.

The number of cells and leaves to probe is calibrated against brute-force search at build time, so
clustered vectors need few probes, and unstructured ones get as many as the target recall requires.
"""

import dataclasses
import functools
import io
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise, repartition_for_compute
from limnotrend.functions.expressions import quote_column_name
from limnotrend.llm.corpus import id_as_long
from limnotrend.llm.forest import (
    Forest,
    euclidean_distances,
    assign_leaves,
    iter_leaves_by_priority,
)
from limnotrend.operators.joins import skew_lookup_join

_SHARD_SCHEMA = (
    "dimension int, cell long, shard long, n_shards long, n_leaves long, forest binary"
)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEYS = ["dimension", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "shard", "block"]


class Router(NamedTuple):
    """Routing tree that maps vectors of one ``dimension`` to cells (its leaves). Other dimensions map to cell 0."""

    dimension: int
    normals: np.ndarray
    cuts: np.ndarray
    n_visits: int

    def home(self, vectors: pa.Array) -> pa.Array:
        """Return the cell that each vector belongs to."""
        is_routed = vectors.value_lengths().to_numpy() == self.dimension
        cells = np.zeros(len(vectors), np.int64)
        routed_vectors = (
            vectors.filter(is_routed)
            .flatten()
            .to_numpy()
            .reshape(is_routed.sum(), self.dimension)
        )
        cells[is_routed] = assign_leaves(self.normals, self.cuts, routed_vectors)
        return pa.array(cells)

    def visits(self, queries: pa.Array) -> pa.Array:
        """Return the cells to probe for each query."""

        def get_probe_cells(query: np.ndarray) -> list[int]:
            return [
                cell
                for _, cell in itertools.islice(
                    iter_leaves_by_priority(self.normals, self.cuts, query),
                    self.n_visits,
                )
            ]

        query_vectors = queries.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                get_probe_cells(query) if len(query) == self.dimension else [0]
                for query in query_vectors
            ],
            pa.list_(pa.int64()),
        )


class VectorIndex(NamedTuple):
    """A bounded-size router and a materialised table with one forest per shard."""

    router: Router
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    n_trees: int = 16,
    leaf_size: int = 32,
    shard_values: int = 1 << 20,
    sample_values: int = 1 << 21,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows in shards of about ``shard_values`` elements, targeting the given ``recall`` at ``k``.

    Only the router is built on a sample, of at most ``sample_values`` elements. Rows with a null id,
    and vectors that are null, empty, all zero or contain a null or non-finite value, are excluded.
    """
    if k < 1 or n_trees < 1 or leaf_size < 2 or not 0 < recall <= 1:
        raise ValueError(
            "An index needs a k of 1 or more, a tree, leaves of 2 or more and a recall in (0, 1]."
        )
    valid_df = materialise(
        _select_valid_vectors(vectors, id_col, vector_col), "vectors"
    )
    router = _build_router(
        valid_df, k, recall ** (1 / 3), shard_values, sample_values, seed
    )
    routed_df = valid_df.withColumn(
        "cell", F.arrow_udf(lambda rows: router.home(rows), "long")("vector")
    )
    sharded_df = _assign_hash_partitions(
        routed_df, "shard", F.lit(shard_values) / F.col("dimension")
    )
    build_shard = functools.partial(
        _build_shard, k, recall ** (2 / 3), n_trees, leaf_size, seed
    )
    shard_groups = repartition_for_compute(sharded_df, [*_CELL_KEYS, "shard"]).groupBy(
        *_CELL_KEYS, "shard"
    )
    return VectorIndex(
        router,
        materialise(
            shard_groups.applyInArrow(lambda rows: build_shard(rows), _SHARD_SCHEMA),
            "forests",
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance, with ties broken by the smaller id. A query never matches its own id
    or vectors of another dimension. Invalid queries produce no rows. Duplicate ids on either side are
    deduplicated, keeping the minimum distance.
    """
    router = index.router
    probe_cells = F.arrow_udf(lambda rows: router.visits(rows), "array<long>")("vector")
    routed_df = materialise(
        _select_valid_vectors(queries, id_col, vector_col).withColumn(
            "cell", probe_cells
        ),
        "queries",
    )
    blocks_df = _assign_hash_partitions(
        routed_df.withColumn("cell", F.explode("cell")), "block", F.lit(block_queries)
    )
    replicated_queries = _replicate_across_partitions(blocks_df, index.shards, "shard")
    replicated_shards = _replicate_across_partitions(index.shards, blocks_df, "block")
    tiles = (
        repartition_for_compute(replicated_shards, _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(
            repartition_for_compute(replicated_queries, _TILE_KEYS).groupBy(*_TILE_KEYS)
        )
    )
    candidates_df = tiles.applyInArrow(
        lambda shard, block: _search_shard(k, shard, block), _SEARCH_RESULT_SCHEMA
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        id_as_long(id_col).alias("id"),
        F.col(quote_column_name(vector_col)).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return vectors.filter(is_valid).distinct().withColumn("dimension", F.size("vector"))


def _build_router(
    vectors: DataFrame,
    k: int,
    recall: float,
    shard_values: int,
    sample_values: int,
    seed: int,
) -> Router:
    """Build a router for the most common dimension: about one cell per shard, each with over ``k`` sampled vectors."""
    dimension, n_rows = vectors.groupBy("dimension").count().orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    n_cells = math.ceil(n_rows * dimension / shard_values)
    if n_cells <= 1:
        return Router(dimension, np.zeros((1, 1, dimension)), np.zeros((1, 1)), 1)
    sample_size = max(sample_values // dimension, 1)
    row_hash = F.xxhash64(F.lit(seed), "id", "vector")
    sampled_df = vectors.filter(
        (F.col("dimension") == dimension)
        & (F.pmod(row_hash, n_rows) < sample_size + 100)
    )
    sample = np.unique(
        _ids_and_vectors(sampled_df.orderBy(row_hash).limit(sample_size).toArrow())[1],
        axis=0,
    )
    rng = np.random.default_rng(seed)
    tree = Forest.grow(sample, 1, max(math.ceil(len(sample) / n_cells), 2 * k + 2), rng)
    return Router(
        dimension, tree.normals, tree.cuts, tree.leaves_for_recall(k, recall, rng)
    )


def _assign_hash_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: Column
) -> DataFrame:
    """Hash-partition each cell's vectors evenly. The hash includes the id, so duplicate vectors do not cause skew."""
    partition_counts = vectors.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / rows_per_partition).alias(f"n_{partition_col}s")
    )
    joined_df = skew_lookup_join(
        vectors,
        materialise(partition_counts, f"{partition_col}-counts"),
        _CELL_KEYS,
        "inner",
    )
    return joined_df.withColumn(
        partition_col, F.pmod(F.xxhash64("id", "vector"), f"n_{partition_col}s")
    )


def _replicate_across_partitions(
    rows: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition that ``other_df`` has in the same cell."""
    partition_counts = materialise(
        other_df.select(*_CELL_KEYS, f"n_{partition_col}s").distinct(),
        f"{partition_col}-counts",
    )
    partition_ids = F.sequence(F.lit(0), F.col(f"n_{partition_col}s") - 1)
    return skew_lookup_join(rows, partition_counts, _CELL_KEYS, "inner").withColumn(
        partition_col, F.explode(partition_ids)
    )


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_shard(
    k: int, recall: float, n_trees: int, leaf_size: int, seed: int, rows: pa.Table
) -> pa.Table:
    """Build a shard's forest. Duplicate vectors are indexed once, so they are retrieved together and do not fill up leaves."""
    ids, vectors = _ids_and_vectors(rows)
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    rng = np.random.default_rng(
        [seed, rows["cell"][0].as_py(), rows["shard"][0].as_py()]
    )
    forest = Forest.grow(unique_vectors, n_trees, leaf_size, rng)
    buffer = io.BytesIO()
    np.savez(buffer, ids=ids, numbers=inverse_indices, **dataclasses.asdict(forest))
    shard = rows.select([*_CELL_KEYS, "shard", "n_shards"])[:1]
    shard = shard.append_column(
        "n_leaves", [[forest.leaves_for_recall(k, recall, rng)]]
    )
    return shard.append_column("forest", [[buffer.getvalue()]])


def _search_shard(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    matches = []
    if len(shard) and len(block):
        arrays = dict(np.load(io.BytesIO(shard["forest"][0].as_py())))
        ids = arrays.pop("ids")
        inverse_indices = arrays.pop("numbers")
        n_leaves = shard["n_leaves"][0].as_py()
        forest = Forest(**arrays)
        for query_id, query in zip(*_ids_and_vectors(block), strict=True):
            candidate_rows = np.flatnonzero(
                forest.candidates(query, n_leaves, k + 1)[inverse_indices]
                & (ids != query_id)
            )
            scores = euclidean_distances(
                forest.vectors.take(inverse_indices[candidate_rows], axis=0), query
            )
            matches += [
                (query_id, *pair) for pair in _top_k(ids[candidate_rows], scores, k)
            ]
    columns = np.array(matches, [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")])
    return pa.table({name: columns[name] for name in columns.dtype.names})


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, float]]:
    """Return the ``k`` distinct ids with the smallest scores. A full sort is only needed when ids are duplicated."""
    if len(scores) > k:
        is_top_k = scores <= np.partition(scores, k - 1)[k - 1]
        if len(np.unique(ids[is_top_k])) >= k:
            ids, scores = ids[is_top_k], scores[is_top_k]
    min_score_by_id = {}
    for row in np.lexsort([ids, scores]):
        min_score_by_id.setdefault(ids[row], scores[row])
        if len(min_score_by_id) == k:
            break
    return list(min_score_by_id.items())
