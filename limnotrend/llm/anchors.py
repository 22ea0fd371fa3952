"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al. 2012).

Anchors are the codewords of a covering code, so every value has a home anchor within the covering
radius. Any value at most ``t`` bits away is then within that radius plus ``t`` of the same anchor.
Each value is replicated as a "visitor" to all anchors in that range and compared with their home values.

Covering all 64 bits at distance 3 would take about 10,000 visitor rows per fingerprint. However, one
of the two halves contains at most half of the differing bits, so each half is covered separately with
the perfect Hamming code of length 31. That takes 32 visitor rows across 2 x 2^26 anchors, with no
false negatives.
"""

import functools
import itertools
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise, repartition_for_compute
from limnotrend.llm.ragged import lengths_to_offsets, concat_ranges, iter_chunk_slices
from limnotrend.operators.joins import skew_lookup_join

CODE_BITS = 31
COVERING_RADIUS = 1
_CHECK_BITS = 5
_COMPARISON_BATCH_SIZE = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 8192
) -> DataFrame:
    """Return edges ``(low, high)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``. Anchors with more than ``tile_size`` visitors
    are split into tiles across tasks. Each task emits a spanning forest rather than every matching pair.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"The distance must be from 0 to 7 bits, not {max_distance}.")
    # Repartition first: Spark partitions by input size, but each fingerprint explodes into dozens of rows.
    tiles = _tile_skewed_anchors(
        assign_anchors(
            repartition_for_compute(fingerprints, ["fingerprint"]), max_distance
        ),
        tile_size,
    )
    sorted_tiles = repartition_for_compute(
        tiles, ["anchor", "tile"]
    ).sortWithinPartitions("anchor", "tile")
    return sorted_tiles.mapInArrow(
        functools.partial(_link_tiles, max_distance), "low long, high long"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint half into one ``at_home`` row plus a visitor row per ``anchor`` in range."""
    halves = fingerprints.select(
        "fingerprint", F.explode(F.array(F.lit(0), F.lit(32))).alias("shift")
    )
    word = F.expr("shiftrightunsigned(fingerprint, shift)").bitwiseAND(
        (1 << CODE_BITS) - 1
    )
    words = halves.withColumn("word", word).withColumn(
        "syndrome", _syndrome(F.col("word"))
    )
    masks_by_syndrome = zip(
        _build_flip_masks(COVERING_RADIUS),
        _build_flip_masks(COVERING_RADIUS + max_distance // 2),
        strict=True,
    )
    masks_sql = ", ".join(
        f"array({', '.join(map(str, home + visitor))})"
        for home, visitor in masks_by_syndrome
    )
    exploded = words.select(
        "*",
        F.posexplode(F.expr(f"array({masks_sql})[syndrome]")).alias("number", "flip"),
    )
    anchor = F.shiftleft(F.col("shift").cast("long"), 32) + F.col("word").bitwiseXOR(
        F.col("flip")
    )
    return exploded.select(
        anchor.alias("anchor"), (F.col("number") == 0).alias("at_home"), "fingerprint"
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of set bits. Codewords have syndrome 0."""
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if bit + 1 >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)
        for check_bit, mask in enumerate(masks)
    )


def _build_flip_masks(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to ``radius`` bits that turn its words into codewords."""
    masks = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in itertools.combinations(range(1, CODE_BITS + 1), weight):
            masks[functools.reduce(operator.xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return masks


def _tile_skewed_anchors(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Salt the home and visitor sides of each skewed anchor, assigning one ``tile`` per pair of salts."""
    is_home = F.col("at_home")
    sides = {"home_parts": is_home, "visitor_parts": ~is_home}
    part_counts = [
        F.ceil(F.count_if(side) / tile_size).alias(name) for name, side in sides.items()
    ]
    skewed_anchors = (
        assignments.groupBy("anchor").agg(*part_counts).filter("visitor_parts > 1")
    )
    joined = skew_lookup_join(
        assignments, materialise(skewed_anchors, "crowded-anchors"), ["anchor"]
    )
    home_parts, visitor_parts = (F.greatest(name, F.lit(1)) for name in sides)
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_home, home_parts).otherwise(visitor_parts)
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_home, visitor_parts).otherwise(home_parts) - 1
    )
    other_salt = F.col("other")
    tile = F.when(is_home, salt * visitor_parts + other_salt).otherwise(
        other_salt * visitor_parts + salt
    )
    return joined.withColumn("other", F.explode(other_salts)).select(
        "anchor", tile.alias("tile"), "at_home", "fingerprint"
    )


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_ids in _rebatch_by_tile(batches):
        is_home = batch["at_home"].to_numpy(zero_copy_only=False)
        fingerprints = batch["fingerprint"].to_numpy()
        home_values = fingerprints[is_home]
        visitor_values = fingerprints[~is_home]
        tile_counts = np.bincount(tile_ids[~is_home], minlength=len(tile_ids))
        visitor_offsets = lengths_to_offsets(tile_counts)[tile_ids[is_home]]
        n_visitors = tile_counts[tile_ids[is_home]]
        low = high = np.empty(0, np.int64)
        for chunk in iter_chunk_slices(n_visitors, _COMPARISON_BATCH_SIZE):
            left = np.repeat(home_values[chunk], n_visitors[chunk])
            right = visitor_values[
                concat_ranges(visitor_offsets[chunk], n_visitors[chunk])
            ]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            low, high = _to_star_edges(
                np.append(low, left[is_match]), np.append(high, right[is_match])
            )
        yield pa.record_batch({"low": low, "high": high})


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each with a batch-local tile index per row."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = lengths_to_offsets(
            (np.diff(rows["anchor"].to_numpy()) != 0)
            | (np.diff(rows["tile"].to_numpy()) != 0)
        )
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield rows[:last_tile_start], tile_ids[:last_tile_start]
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield rows, np.zeros(len(rows), np.int64)


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with edges from its smallest vertex to every other vertex."""
    vertices, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    parent = np.arange(len(vertices))
    while ((roots := parent[endpoints].reshape(2, -1))[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_leaf = parent != np.arange(len(vertices))
    return vertices[parent[is_leaf]], vertices[is_leaf]
