"""Null-safe joins and unions for manually maintained data, where null is a valid key value."""

import functools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from limnotrend.cluster import (
    fits_broadcast,
    get_shuffle_partition_count,
    repartition_for_compute,
)
from limnotrend.functions.expressions import quote_column_name

_FILTERING_JOIN_TYPES = ("semi", "anti")
_RIGHT_PRESERVING_JOIN_TYPES = ("right", "full")
_JOIN_TYPES = ("inner", "left", *_RIGHT_PRESERVING_JOIN_TYPES, *_FILTERING_JOIN_TYPES)
MIN_HOT_KEY_ROWS = 1000
# A task can sort this many rows of the widest sheet in a few hundred megabytes, without spilling to disk.
ROWS_PER_TASK = 500_000

JoinKeys = Sequence[str] | Mapping[str, str]


def _to_key_mapping(keys: JoinKeys) -> dict[str, str]:
    return dict(keys) if isinstance(keys, Mapping) else {key: key for key in keys}


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Perform a null-safe equi-join, returning each join key once under its left name.

    ``keys`` may map left names to right names. Non-key columns present on both sides get ``suffixes``.
    No broadcast hint is used, because nearly every input grows with the data.
    """
    if how not in _JOIN_TYPES or not keys:
        raise ValueError(
            f"A join needs at least one key and a kind among {_JOIN_TYPES}, not {list(keys)} and {how!r}."
        )
    key_map = _to_key_mapping(keys)
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(key_map)}
    value_cols = [name for name in right.columns if name not in key_map.values()]
    collisions = (
        []
        if how in _FILTERING_JOIN_TYPES
        else [name for name in value_cols if name in left.columns]
    )
    if collisions:
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in collisions if name not in aliases}
        )
    renames = {name: name + suffixes[1] for name in collisions}
    right = right.withColumnsRenamed(
        {**renames, **{key_map[key]: alias for key, alias in aliases.items()}}
    )

    joined = left.join(
        right,
        F.expr(
            " AND ".join(
                f"{quote_column_name(key)} <=> {aliases[key]}" for key in aliases
            )
        ),
        how,
    )
    if how in _RIGHT_PRESERVING_JOIN_TYPES:
        joined = joined.withColumns(
            {
                key: F.coalesce(quote_column_name(key), alias)
                for key, alias in aliases.items()
            }
        )
    return joined.drop(*aliases.values())


def natural_join(left: DataFrame, right: DataFrame, how: str = "full") -> DataFrame:
    """Join on every column name that the two sides share."""
    return join_on(
        left, right, [name for name in left.columns if name in right.columns], how
    )


class HotKeys:
    """Detects skewed keys whose load exceeds the average shuffle partition size.

    With multiple ``dfs``, a key's load is the product of its row counts, as in a join. Counts are
    computed lazily and cached, so several joins can reuse them. The number of hot keys is capped at
    the partition count, since no more can exceed an even share of the rows. For pre-aggregated
    inputs, ``weight`` names the column holding the number of source rows each row represents.
    """

    def __init__(self, keys: Sequence[str], *dfs: DataFrame, weight: str | None = None):
        self.keys = list(keys)
        self._sides = dfs
        self._weight = weight

    @property
    def counts(self) -> dict[int, list[int]]:
        """Row counts per input for each hot key, indexed by key hash."""
        return self._census[0]

    @property
    def sort_tasks(self) -> int:
        """Number of tasks needed to sort all counted rows in memory, and at least the shuffle partition count."""
        return max(
            get_shuffle_partition_count(self._sides[0].sparkSession),
            math.ceil(self._census[1] / ROWS_PER_TASK),
        )

    @functools.cached_property
    def _census(self) -> tuple[dict[int, list[int]], int]:
        n_partitions = get_shuffle_partition_count(self._sides[0].sparkSession)
        side_ids = range(len(self._sides))
        key = self._hash().alias("key")
        weight = (F.col(self._weight) if self._weight else F.lit(1)).alias("weight")
        hashed = append(
            self._sides[i].select(key, weight, F.lit(i).alias("side")) for i in side_ids
        )
        count_exprs = [
            F.sum(F.when(F.col("side") == i, F.col("weight")).otherwise(0))
            for i in side_ids
        ]
        key_counts = hashed.rollup("key").agg(F.array(count_exprs).alias("rows"))
        load = math.prod(F.greatest(F.col("rows")[i], F.lit(1.0)) for i in side_ids)
        candidates = key_counts.filter(load > MIN_HOT_KEY_ROWS).orderBy(
            F.isnotnull("key"), load.desc()
        )
        top_keys = dict(candidates.take(n_partitions + 1))
        total = sum(top_keys.pop(None, []))
        return {
            key: counts
            for key, counts in top_keys.items()
            if math.prod(filter(None, counts)) > total / n_partitions
        }, total

    def is_hot(
        self, columns: Sequence[Column] = (), on_all_sides: bool = False
    ) -> Column:
        """Return a predicate matching hot keys in the key columns, or in other ``columns`` of the same types."""
        return self._hash(columns).isin(
            [
                key
                for key, counts in self.counts.items()
                if all(counts) or not on_all_sides
            ]
        )

    def _hash(self, columns: Sequence[Column] = ()) -> Column:
        # xxhash64 skips nulls, so hash their positions explicitly.
        columns = columns or [F.col(quote_column_name(key)) for key in self.keys]
        dtypes = [self._sides[0].schema[key].dataType for key in self.keys]
        return F.xxhash64(*columns, *map(_null_pattern, columns, dtypes))


def _null_pattern(value: Column, kind: DataType) -> Column:
    fields = kind.fields if isinstance(kind, StructType) else []
    return F.struct(
        F.isnull(value),
        *[_null_pattern(value[field.name], field.dataType) for field in fields],
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply a ``transform`` that treats each value of the string column ``key`` independently.

    ``transform`` receives a subset of the rows and a flag saying whether it is partitioned by ``key``, in
    which case aggregations and windows within a key need no further shuffle. Non-hot keys are shuffled
    once, with a partition count that scales with the row count. Hot keys are not repartitioned.
    """
    hot = hot or HotKeys([key], rows)
    results = [
        transform(
            repartition_for_compute(
                rows.filter(~hot.is_hot()), [quote_column_name(key)], hot.sort_tasks
            ),
            True,
        )
    ]
    if hot.counts:
        results.append(transform(rows.filter(hot.is_hot()), False))
    return append(results)


def skew_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    hot: HotKeys | None = None,
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key, using ``join_on``.

    If the lookup is too large to broadcast, hot keys are salted across all partitions and their lookup
    rows are replicated for each salt. If ``rows`` is expensive to compute, pass ``hot`` keys counted
    on its source; they may cover a subset of the join key columns.

    Round-robin salting blocks predicate pushdown. To allow it, pass ``told_apart_by`` columns to hash
    for the salt instead. Their values must be deterministic across task retries.
    """
    if how in _RIGHT_PRESERVING_JOIN_TYPES:
        raise ValueError(
            f"A lookup keeps no unmatched rows of its table, so it cannot be a {how} join."
        )
    key_map, hot = _to_key_mapping(keys), hot or HotKeys(keys, rows)
    if fits_broadcast(lookup) or not hot.counts:
        return join_on(rows, lookup, keys, how)
    n_salts = get_shuffle_partition_count(rows.sparkSession)
    dtypes = dict(rows.dtypes)
    is_hot_entry = hot.is_hot(
        [
            F.col(quote_column_name(key_map[key])).try_cast(dtypes[key])
            for key in hot.keys
        ]
    )
    indexed = (
        rows.withColumn("_turn", F.hash(*map(quote_column_name, told_apart_by)))
        if told_apart_by
        else _with_round_robin_index(rows)
    )
    salt = F.when(hot.is_hot(), F.pmod("_turn", n_salts)).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot_entry, n_salts - 1).otherwise(0))
    salted = indexed.withColumn("_salt", salt), lookup.withColumn(
        "_salt", F.explode(salts)
    )
    return join_on(*salted, {**key_map, "_salt": "_salt"}, how).drop("_salt", "_turn")


def skew_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Perform a full outer ``join_on`` that handles skew on both sides, as is common with null keys.

    Hot keys are salted over a square grid. Each left row is replicated across one grid row and each
    right row across one grid column, so every pair is joined exactly once.
    """
    hot = HotKeys(keys, left, right)
    if not hot.counts:
        return join_on(left, right, keys, "full", suffixes)
    size = math.isqrt(get_shuffle_partition_count(left.sparkSession) - 1) + 1
    is_hot_match = hot.is_hot(on_all_sides=True)
    salt = F.pmod("_turn", size)
    replica = F.col("_other")
    replicas = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_match, size - 1).otherwise(0))
    )
    fallback_cell = F.when(hot.is_hot(), F.pmod("_turn", size * size)).otherwise(0)

    def add_salt(rows: DataFrame, marker_col: str, cell: Column) -> DataFrame:
        grid_cols = {
            "_cell": F.when(is_hot_match, cell).otherwise(fallback_cell),
            marker_col: F.lit(True),
        }
        return (
            _with_round_robin_index(rows)
            .withColumn("_other", replicas)
            .withColumns(grid_cols)
            .drop("_turn", "_other")
        )

    salted = add_salt(left, "_in_left", salt * size + replica), add_salt(
        right, "_in_right", replica * size + salt
    )
    joined = join_on(*salted, [*keys, "_cell"], "full", suffixes)
    return joined.filter(~is_hot_match | F.expr("_in_left AND _in_right")).drop(
        "_cell", "_in_left", "_in_right"
    )


def _with_round_robin_index(rows: DataFrame) -> DataFrame:
    """Add a sequential ``_turn`` index with a per-partition offset, which distinguishes even exact duplicates.

    Rows are sorted first to keep the index deterministic across task retries. Floating-point
    columns sort last, because their least significant bits may vary.
    """
    dtypes = {
        quote_column_name(name): dtype
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    }
    float_cols = [
        name for name, dtype in dtypes.items() if "double" in dtype or "float" in dtype
    ]
    exact_cols = [name for name in dtypes if name not in float_cols]
    ordered = rows.sortWithinPartitions(
        F.xxhash64(F.lit(0), *exact_cols), *exact_cols, *float_cols
    )
    return ordered.withColumn(
        "_turn", F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates back onto each row. Unlike a window, this does not force a group into one partition."""
    return skew_lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def append_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with ``append``, adding a leading column that identifies each row's source."""
    return append(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
