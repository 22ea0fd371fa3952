"""A forest of random-projection trees over a bounded set of vectors (Dasgupta and Freund 2008)."""

import dataclasses
import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np

from limnotrend.llm.ragged import concat_ranges

_KMEANS_ITERATIONS = 2
_KMEANS_SAMPLE_SIZE = 256
_N_PROBES = 64
_CACHE_BLOCK_VALUES = 1 << 15


@dataclasses.dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Each node splits its vectors at the median of their projections onto a unit normal. ``members`` stores
    each tree's vector indices in leaf order, so every subtree is a contiguous slice.
    """

    vectors: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls, vectors: np.ndarray, n_trees: int, leaf_size: int, rng: np.random.Generator
    ) -> "Forest":
        """Build a forest that indexes all the vectors, with at most ``leaf_size`` per leaf."""
        n_leaves = 1 << (math.ceil(len(vectors) / leaf_size) - 1).bit_length()
        normals = np.zeros((n_trees, n_leaves, vectors.shape[1]), np.float32)
        thresholds = np.zeros((n_trees, n_leaves))
        forest = cls(
            vectors,
            normals,
            thresholds,
            np.tile(np.arange(len(vectors), dtype=np.int32), (n_trees, 1)),
        )
        for tree, node in itertools.product(range(n_trees), range(1, n_leaves)):
            members = forest._below(tree, node)
            node_vectors = vectors[members]
            normals[tree, node] = _random_direction(node_vectors, rng)
            projections = node_vectors @ normals[tree, node]
            order = np.argsort(projections)
            n_left = len(forest._below(tree, 2 * node))
            members[:], thresholds[tree, node] = (
                members[order],
                projections[order[n_left - 1 : n_left + 1]].mean(),
            )
        return forest

    def _below(self, tree: int, node: int) -> np.ndarray:
        depth = node.bit_length() - 1
        position = node - (1 << depth)
        n_vectors = len(self.vectors)
        return self.members[
            tree, position * n_vectors >> depth : (position + 1) * n_vectors >> depth
        ]

    def _leaf_starts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the start offset of each given leaf in its tree's ``members``."""
        n_leaves = self.cuts.shape[1]
        return (nodes - n_leaves) * len(self.vectors) // n_leaves

    def _homes(self) -> np.ndarray:
        """Return each vector's leaf assignment in every tree."""
        nodes = np.arange(self.cuts.shape[1], 2 * self.cuts.shape[1] + 1)
        assignments = np.empty_like(self.members)
        np.put_along_axis(
            assignments,
            self.members,
            np.repeat(nodes[:-1], np.diff(self._leaf_starts(nodes))),
            axis=1,
        )
        return assignments.T

    def candidates(
        self, query: np.ndarray, n_leaves: int, min_candidates: int
    ) -> np.ndarray:
        """Return a mask of the vectors in the top ``n_leaves`` leaves, probing more to reach ``min_candidates``."""
        mask = np.zeros(len(self.vectors), bool)
        leaves = iter_leaves_by_priority(self.normals, self.cuts, query)
        trees, nodes = map(
            np.array, zip(*itertools.islice(leaves, n_leaves), strict=True)
        )
        starts = self._leaf_starts(nodes)
        stops = self._leaf_starts(nodes + 1)
        mask[
            self.members.take(concat_ranges(trees * len(mask) + starts, stops - starts))
        ] = True
        while np.count_nonzero(mask) < min_candidates and (leaf := next(leaves, None)):
            mask[self._below(*leaf)] = True
        return mask

    def leaves_for_recall(self, k: int, recall: float, rng: np.random.Generator) -> int:
        """Estimate how many leaves to probe for the target recall@k. The result is at least the number of trees.

        A sample of the indexed vectors serves as queries, with their true neighbours found by brute force.
        """
        probe_counts = [len(self.members)]
        assignments = self._homes()
        for query_index in rng.permutation(len(self.vectors))[:_N_PROBES]:
            query = self.vectors[query_index]
            nearest = np.argsort(euclidean_distances(self.vectors, query))[1 : k + 1]
            probe_counts += _count_probes_until_found(
                iter_leaves_by_priority(self.normals, self.cuts, query),
                assignments[nearest].tolist(),
            )
        return max(len(self.members), math.ceil(np.quantile(probe_counts, recall)))


def _count_probes_until_found(
    leaves: Iterator[tuple[int, int]], assignments: list[list[int]]
) -> Iterator[int]:
    """Yield the number of ``leaves`` probed to find each target vector, given its leaf assignment in every tree."""
    target_leaves = {leaf for nodes in assignments for leaf in enumerate(nodes)}
    for n_visited, (tree, node) in enumerate(leaves, 1):
        if (tree, node) in target_leaves:
            yield from (n_visited for nodes in assignments if nodes[tree] == node)
            assignments = [nodes for nodes in assignments if nodes[tree] != node]
        if not assignments:
            return


def iter_leaves_by_priority(
    normals: np.ndarray, thresholds: np.ndarray, query: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield ``(tree, node)`` for every leaf in best-first order.

    The trees share one priority queue. A branch's cost is the sum of squared distances from the query
    to the split hyperplanes crossed to reach it, so the search favours the trees that best fit the query.
    """
    n_trees, n_leaves = thresholds.shape
    # One matrix product over all splits is faster than a few dozen individual dot products.
    margins = memoryview(normals @ query - thresholds)
    queue = [(0.0, tree, 1) for tree in range(n_trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < n_leaves:
            margin = margins[tree, node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield tree, node


def assign_leaves(
    normals: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Assign each vector to a leaf of the first tree. The vectors need not be in the index."""
    nodes = np.ones(len(vectors), np.int64)
    for _ in range(thresholds.shape[1].bit_length() - 1):
        nodes = 2 * nodes + (
            np.vecdot(normals[0, nodes], vectors) > thresholds[0, nodes]
        )
    return nodes


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances to ``query`` in double precision, in blocks that fit in the CPU cache."""
    sq_distances = np.empty(len(vectors))
    query_f64 = query.astype(float)
    block_size = math.ceil(_CACHE_BLOCK_VALUES / len(query))
    for start in range(0, len(vectors), block_size):
        differences = vectors[start : start + block_size].astype(float)
        differences -= query_f64
        sq_distances[start : start + block_size] = np.vecdot(differences, differences)
    return np.sqrt(sq_distances)


def _random_direction(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector, refined towards high variance by a few 2-means iterations on a sample."""
    sample = vectors[rng.permutation(len(vectors))[:_KMEANS_SAMPLE_SIZE]].astype(float)
    sample -= sample.mean(axis=0)
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(_KMEANS_ITERATIONS):
        direction = np.sign(sample @ direction) @ sample
    return direction / (np.linalg.norm(direction) or 1)
