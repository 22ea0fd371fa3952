"""Kendall scores and Sen slopes.

Pairwise slopes are computed only here, in bounded chunks. Only sums and order statistics are returned to Spark.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from limnotrend.functions.numeric import TIE_DECIMALS

MIN_BLOCK_POINTS = 4
CHUNK_SLOPES = 4_000_000
BUCKETS = 4096

Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]


class Blocks:
    """A matrix with one time-ordered row per block and NaN for missing values. Values are compared only within a block.

    ``times`` has either a single row shared by all blocks or one row per block.
    """

    def __init__(self, times: np.ndarray, grid: np.ndarray):
        self.times = times
        self.grid = grid
        self.levels = np.round(grid, TIE_DECIMALS)
        self.sizes = (~np.isnan(grid)).sum(axis=1)
        self.n_pairs = int(self.sizes @ (self.sizes - 1)) // 2
        self.is_small = grid.size * grid.shape[1] <= CHUNK_SLOPES
        self._only_chunk = list(self._derive_chunks()) if self.is_small else []

    @classmethod
    def by_label(
        cls, times: np.ndarray, values: np.ndarray, labels: np.ndarray
    ) -> "Blocks":
        """Group a series into blocks by label, dropping short blocks. Expects at most one point per label and time."""
        steps = np.unique(times)
        block_keys = np.unique(labels)
        grid = np.full((len(block_keys), len(steps)), np.nan)
        grid[block_keys.searchsorted(labels), steps.searchsorted(times)] = np.where(
            np.isfinite(values), values, np.nan
        )
        grid = grid[np.isfinite(grid).sum(axis=1) >= MIN_BLOCK_POINTS]
        has_data = np.isfinite(grid).any(axis=0)
        return cls(steps[None, has_data], grid[:, has_data])

    def chunks(self) -> Iterable[Chunk]:
        """Return chunks of (earlier time indices, later time indices, pairwise slopes per block)."""
        return self._only_chunk if self.is_small else self._derive_chunks()

    def _derive_chunks(self) -> Iterator[Chunk]:
        indices = np.arange(self.grid.shape[1])
        stride = max(1, CHUNK_SLOPES // max(1, self.grid.size))
        for start in range(0, len(indices), stride):
            earlier, later = np.nonzero(indices[start : start + stride, None] < indices)
            earlier += start
            deltas = self.grid.take(later, axis=1) - self.grid.take(earlier, axis=1)
            deltas[
                self.levels.take(later, axis=1) == self.levels.take(earlier, axis=1)
            ] = 0.0
            yield earlier, later, deltas / (
                self.times.take(later, axis=1) - self.times.take(earlier, axis=1)
            )

    def slopes(self) -> Iterator[np.ndarray]:
        """Yield all within-block slopes in chunks."""
        return (slopes[~np.isnan(slopes)] for _, _, slopes in self.chunks())

    def variances(self) -> np.ndarray:
        """Return the variance of each block's score, corrected for ties."""
        indices = np.arange(self.grid.shape[1])
        is_tie_start = (
            np.diff(np.sort(self.levels, axis=1), axis=1, prepend=np.nan) != 0
        )
        preceding_ties = indices - np.maximum.accumulate(indices * is_tie_start, axis=1)
        # For a group of c tied values, these terms sum to c (c - 1) (2c + 5).
        tie_correction = (6.0 * preceding_ties * (preceding_ties + 2)).sum(axis=1)
        return (
            self.sizes * (self.sizes - 1.0) * (2 * self.sizes + 5) - tie_correction
        ) / 18

    def dependent_variance(self) -> float:
        """Return the variance of the total score, including covariance between blocks (Hirsch and Slack 1984)."""
        sum_squares = 0.0
        ranks = np.zeros(self.grid.shape[1])
        for earlier, later, slopes in self.chunks():
            signs = ((slopes > 0).view(np.int8) - (slopes < 0).view(np.int8)).sum(
                axis=0
            )
            sum_squares += signs @ signs
            ranks += np.bincount(later, signs, len(ranks)) - np.bincount(
                earlier, signs, len(ranks)
            )
        return float(sum_squares + ranks @ ranks) / 3


def pooled_slopes(block_sets: Iterable[Blocks]) -> Iterator[np.ndarray]:
    """Yield the slopes of all blocks in ``block_sets`` in chunks."""
    return (chunk for blocks in block_sets for chunk in blocks.slopes())


def _middle_ranks(count: int) -> list[int]:
    return [(count - 1) // 2, count // 2]


def pooled_score(block_sets: list[Blocks]) -> tuple[int, float, float]:
    """Return the exact Kendall score and the lower and upper median slopes, pooled across all blocks."""
    n_pairs = sum(blocks.n_pairs for blocks in block_sets)
    if n_pairs <= CHUNK_SLOPES:
        slopes = np.sort(np.concatenate(list(pooled_slopes(block_sets))))
        return int(np.sign(slopes).sum()), *slopes[_middle_ranks(n_pairs)]
    score = sum(int(np.sign(chunk).sum()) for chunk in pooled_slopes(block_sets))
    return score, *(
        _select_slope_by_rank(block_sets, rank) for rank in _middle_ranks(n_pairs)
    )


def separate_scores(blocks: Blocks) -> np.ndarray:
    """Compute ``pooled_score`` for each block separately, as three rows. Blocks must have no missing values."""
    if not blocks.is_small:
        single_blocks = map(Blocks, blocks.times[:, None], blocks.grid[:, None])
        return np.transpose([pooled_score([block]) for block in single_blocks])
    slopes = np.sort(np.hstack([chunk for _, _, chunk in blocks.chunks()]), axis=1)
    return np.vstack(
        [np.sign(slopes).sum(axis=1), slopes[:, _middle_ranks(slopes.shape[1])].T]
    )


def _select_slope_by_rank(block_sets: list[Blocks], rank: int) -> float:
    """Select the slope at ``rank`` by iterative histogram refinement, holding only one chunk in memory at a time."""
    high = max(np.abs(chunk).max(initial=0.0) for chunk in pooled_slopes(block_sets))
    low = -high
    while low < high:
        _, counts, minima, maxima = histogram(pooled_slopes(block_sets), low, high)
        bucket = np.searchsorted(counts.cumsum(), rank, side="right")
        low, high = minima[bucket], maxima[bucket]
    return high


def histogram(chunks: Iterable[np.ndarray], low: float, high: float) -> np.ndarray:
    """Return the index, count, minimum and maximum of each non-empty bucket between ``low`` and ``high``.

    Bucket 0 counts the values below ``low``, so cumulative counts give ranks among all slopes.
    """
    n_buckets = BUCKETS + 2
    counts = np.zeros(n_buckets)
    minima = np.full(n_buckets, np.inf)
    maxima = np.full(n_buckets, -np.inf)
    for chunk in chunks:
        slopes = chunk[(chunk >= low) & (chunk <= high)]
        bucket = 1 + ((slopes - low) / (high - low) * BUCKETS).astype(int)
        counts += np.bincount(bucket, minlength=n_buckets)
        counts[0] += np.count_nonzero(chunk < low)
        np.minimum.at(minima, bucket, slopes)
        np.maximum.at(maxima, bucket, slopes)
    return np.array([np.arange(n_buckets), counts, minima, maxima])[:, counts > 0]
