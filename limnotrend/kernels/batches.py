"""Convert between Arrow columns of time series and NumPy arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target number of points per stack of series, chosen so the working arrays fit in the CPU cache.
_STACK_POINTS = 2048


class SeriesBatch:
    """A column of series flattened into a 2D array with one row per field. Null series are treated as empty."""

    def __init__(self, series: pa.ListArray):
        columns = series.flatten().flatten()
        self.fields = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
        )
        self.lengths = series.value_lengths().fill_null(0).to_numpy()
        self._offsets = np.concatenate([[0], np.cumsum(self.lengths)])

    def each(self) -> Iterator[np.ndarray]:
        """Yield the fields of each series in order."""
        return (self.fields[:, start:end] for start, end in pairwise(self._offsets))

    def stacks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group non-empty series into stacks with the same length and number of distinct times (the first field).

        Yields the series indices within the batch, and their point indices with one row per series.
        Vectorising over a stack is several times faster than processing each series separately.
        """
        series_indices = np.flatnonzero(self.lengths)
        starts = self._offsets[series_indices]
        lengths = self.lengths[series_indices].astype(int)
        time_changes = np.cumsum(np.diff(self.fields[0], prepend=np.nan) != 0)
        shape_keys = (
            lengths * lengths
            + time_changes[starts + lengths - 1]
            - time_changes[starts]
        )
        for shape_key in np.unique(shape_keys):
            group_indices = np.flatnonzero(shape_keys == shape_key)
            length = lengths[group_indices[0]]
            stack_size = max(1, _STACK_POINTS // length)
            for stack_indices in np.split(
                group_indices, range(stack_size, len(group_indices), stack_size)
            ):
                yield series_indices[stack_indices], starts[
                    stack_indices, None
                ] + np.arange(length)


def to_list_array(
    fields: np.ndarray, lengths: Sequence[int], names: Sequence[str]
) -> pa.ListArray:
    """Build an Arrow list-of-structs column from flattened fields in the ``SeriesBatch`` layout."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields), names=list(names))
    )
