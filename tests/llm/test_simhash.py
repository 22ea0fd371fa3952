import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from limnotrend.llm import anchors, queries
from limnotrend.llm.anchors import link_fingerprints, assign_anchors
from limnotrend.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    mark_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    override_spark_conf,
    read_table_rows,
)
from tests.support.compare import to_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def close_pairs(fingerprints, max_distance):
    bits = np.array(
        [fingerprint % (1 << 64) for fingerprint in fingerprints], np.uint64
    )
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[i], fingerprints[j]) for i, j in pair_indices]


def random_walk_fingerprints(seed, n_walks, n_steps, bit_positions=range(64)):
    """Generate signed fingerprints from random walks that flip one to six bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_walks):
        fingerprint = rng.getrandbits(64)
        for _ in range(n_steps):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
            )
            fingerprints.add(fingerprint - (fingerprint >> 63 << 64))
    return sorted(fingerprints)


def test_fingerprints_match_reference_implementation():
    for text in [text for _, text in EDGE_CASE_TEXTS] + [
        "Two words",
        "a b c d",
        generate_text(1, 60_000),
    ]:
        assert compute_simhash((text or "").encode(), 3) % (
            1 << 64
        ) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(1, 8192), (3, 8192), (3, 5), (5, 8192)]
)
def test_anchor_components_match_brute_force(spark, max_distance, tile_size):
    fingerprints = random_walk_fingerprints(1, 150, 8) + random_walk_fingerprints(
        2, 1, 100, [0, 1, 30, 31, 32, 40, 41, 42, 43, 44, 62, 63]
    )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        edges = to_sorted_tuples(
            link_fingerprints(fingerprints_df, max_distance, tile_size)
        )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close_pairs(fingerprints, max_distance)
    )


def test_skewed_anchor_is_tiled_and_emits_few_edges(spark):
    fingerprints_df = spark.range(1 << 10).select(
        F.shiftleft("id", 40).alias("fingerprint")
    )
    assignments = assign_anchors(fingerprints_df, 3)
    assert assignments.filter("anchor = 0").count() == 2 << 10
    assert (
        anchors._tile_skewed_anchors(assignments, 100)
        .groupBy("anchor", "tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 260
    )
    assert link_fingerprints(fingerprints_df, 3).count() < 10 << 10


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    text = generate_text(3, 3000)
    rows = EDGE_CASE_TEXTS + [
        (30, text),
        (31, text.upper()),
        (29, text + " more"),
        (None, text),
        (32, generate_text(4, 3000)),
    ]
    docs = make_documents(spark, rows)
    marked = to_sorted_tuples(
        mark_near_duplicates(docs)
        .filter("group_size > 1")
        .select("doc_id", "component_id", "group_size")
    )
    blank_group = [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    duplicate_pair = [(4, 4, 2), (4, 4, 2)]
    assert marked == [
        *blank_group,
        *duplicate_pair,
        (29, 29, 4),
        (30, 29, 4),
        (31, 29, 4),
        (None, 29, 4),
    ]

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    removed = Counter(rows) - Counter(
        to_sorted_tuples(deduplicated.select("doc_id", "text"))
    )
    assert Counter(doc_id for doc_id, _ in removed.elements()) == Counter(
        [2, 3, 4, 30, 31, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    distinct_fingerprints = sorted(set(fingerprints.values()))
    components = connected_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints, 3)
    )
    component_ids = {
        value: min(
            doc_id
            for doc_id in fingerprints
            if fingerprints[doc_id] in components[value]
        )
        for value in distinct_fingerprints
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert to_sorted_tuples(queries.near_duplicates(spark, small_dir)) == expected
