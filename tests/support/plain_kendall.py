"""Reference Mann-Kendall tests, implemented directly from the published pairwise formulas."""

import math
import statistics
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations, product

Block = Mapping[int, float]


def _pairwise_difference(block: Block, earlier: int, later: int) -> float:
    if (
        earlier not in block
        or later not in block
        or round(block[earlier], 9) == round(block[later], 9)
    ):
        return 0.0
    return block[later] - block[earlier]


def _pairwise_sign(block: Block, earlier: int, later: int) -> int:
    difference = _pairwise_difference(block, earlier, later)
    return (difference > 0) - (difference < 0)


def slopes(blocks: Sequence[Block]) -> list[float]:
    return [
        _pairwise_difference(block, i, j) / (j - i)
        for block in blocks
        for i, j in combinations(sorted(block), 2)
    ]


def compute_mann_kendall(blocks: Sequence[Block]) -> dict[str, float]:
    statistic = sum(
        _pairwise_sign(block, i, j)
        for block in blocks
        for i, j in combinations(sorted(block), 2)
    )
    variance = 0.0
    for block in blocks:
        n, tie_counts = (
            len(block),
            Counter(round(value, 9) for value in block.values()).values(),
        )
        variance += (
            n * (n - 1) * (2 * n + 5)
            - sum(c * (c - 1) * (2 * c + 5) for c in tie_counts)
        ) / 18
    return {
        "statistic": statistic,
        "variance": variance,
        "p_value": (
            math.erfc((abs(statistic) - 1) / math.sqrt(2 * variance))
            if statistic
            else 1.0
        ),
        "slope": statistics.median(slopes(blocks)),
        "tau": statistic / len(slopes(blocks)),
    }


def compute_variance_with_covariance(blocks: Sequence[Block]) -> float:
    """Sum the rank-based covariances over all pairs of blocks, assigning the mean rank to missing values."""
    years = sorted(set().union(*blocks))
    n = len(years)
    ranks = [
        [
            (n + 1 + sum(_pairwise_sign(block, other, year) for other in years)) / 2
            for year in years
        ]
        for block in blocks
    ]
    variance = 0.0
    for g, h in product(range(len(blocks)), repeat=2):
        concordance = sum(
            _pairwise_sign(blocks[g], i, j) * _pairwise_sign(blocks[h], i, j)
            for i, j in combinations(years, 2)
        )
        variance += (
            concordance + 4 * math.sumprod(ranks[g], ranks[h]) - n * (n + 1) ** 2
        ) / 3
    return variance
