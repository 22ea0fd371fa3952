"""Trend tests and slopes that pool the stations of a region (Helsel and Frans 2006).

One region may contain most of a table, and has far more pairwise slopes than rows. Slopes are therefore
never shuffled or collected: each task computes them locally for its stations and returns counts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from limnotrend.cluster import materialise, repartition_for_compute
from limnotrend.functions.significance import kendall_p_value, significance_stars
from limnotrend.kernels.batches import SeriesBatch, to_list_array
from limnotrend.kernels.slopes import (
    MIN_BLOCK_POINTS,
    Blocks,
    histogram,
    pooled_score,
    pooled_slopes,
)
from limnotrend.operators.joins import join_on, skew_lookup_join, with_group_aggregates
from limnotrend.operators.kendall import OK, prepare_kendall_series
from limnotrend.operators.series import POINTS, field, split_series

# Target number of pairwise slopes per shard, about 8 MB in a task.
SHARD_PAIRS = 1_000_000

_SHARD_SCORES = pa.struct(
    [
        ("statistic", pa.int64()),
        ("variance", pa.float64()),
        ("low", pa.float64()),
        ("high", pa.float64()),
    ]
)
_BUCKET_FIELDS = ("bucket", "count", "low", "high")


def _pool(shard: pa.ListScalar) -> list[Blocks]:
    batch = SeriesBatch(shard.values)
    return [
        Blocks(*batch.fields[:, point_indices]) for _, point_indices in batch.stacks()
    ]


def _score_shard(shard_blocks: list[Blocks]) -> tuple:
    statistic, low, high = pooled_score(shard_blocks)
    return (
        statistic,
        sum(blocks.variances().sum() for blocks in shard_blocks),
        low,
        high,
    )


def _score_batch(shards: pa.Array) -> pa.Array:
    return pa.array(
        [_score_shard(_pool(shard)) if len(shard) else (None,) * 4 for shard in shards],
        _SHARD_SCORES,
    )


def _histogram_batch(shards: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    shard_ranges = zip(shards, lows.to_pylist(), highs.to_pylist(), strict=True)
    histograms = [
        histogram(pooled_slopes(_pool(shard)), low, high)
        for shard, low, high in shard_ranges
    ]
    return to_list_array(
        np.hstack(histograms), [hist.shape[1] for hist in histograms], _BUCKET_FIELDS
    )


def regional_kendall(
    df: DataFrame,
    region_keys: Sequence[str],
    station_keys: Sequence[str],
    time: str = "year",
    value: str = "value",
    shard_pairs: int = SHARD_PAIRS,
) -> DataFrame:
    """Run a Kendall test per region, with each station as a block, and compute the exact pooled median slope.

    Stations with duplicate time steps or too few points are counted in ``n_skipped``. Stations are
    hash-partitioned into shards of roughly ``shard_pairs`` slopes each. A single-shard region needs
    only one pass. For larger regions, the shard medians bound the overall median, and each pass over
    the shards narrows that range by a factor of about 1,000 until the result is exact.
    """
    keys = list(dict.fromkeys([*region_keys, *station_keys]))
    regions_df = _pooled(
        prepare_kendall_series(df, keys, time, value), region_keys, keys, shard_pairs
    )
    return regions_df.withColumn(
        "p_value", kendall_p_value(F.col("statistic"), F.col("variance"))
    ).select(
        *region_keys,
        "n_blocks",
        "n_skipped",
        "statistic",
        "p_value",
        "slope",
        F.expr("statistic / _pairs AS tau"),
        significance_stars(F.col("p_value")).alias("stars"),
    )


def pooled_slope(
    series_df: DataFrame,
    region_keys: Sequence[str],
    time: str = "year",
    block: str = "month",
    value: str = "value",
    shard_pairs: int = SHARD_PAIRS,
) -> DataFrame:
    """Return the exact median ``slope`` of each region's within-block slopes, with ``n_pairs`` and ``n_blocks``."""
    blocks_df = split_series(series_df, block)
    keys = [name for name in blocks_df.columns if name != POINTS]
    points = F.arrays_zip(field(time).alias(time), field(value).alias(value))
    n_points = F.size(POINTS).cast("long")
    valid_df = blocks_df.where(n_points >= MIN_BLOCK_POINTS).withColumns(
        {POINTS: points, "n": n_points, "status": F.lit(OK)}
    )
    regions_df = _pooled(valid_df, region_keys, keys, shard_pairs)
    return regions_df.select(
        *region_keys, "n_blocks", F.col("_pairs").alias("n_pairs"), "slope"
    )


def _pooled(
    stations_df: DataFrame,
    region_keys: Sequence[str],
    keys: Sequence[str],
    shard_pairs: int,
) -> DataFrame:
    """Return one row per region, with the summed station counts and scores and the pooled median ``slope``."""
    stations_df = materialise(stations_df, "stations")
    shards_df = materialise(
        _build_scored_shards(stations_df, region_keys, keys, shard_pairs), "shards"
    )
    regions_df = shards_df.groupBy(*region_keys).agg(
        *[F.sum(name).alias(name) for name in ("n_blocks", "n_skipped", "_pairs")],
        F.sum("_scores.statistic").alias("statistic"),
        F.sum("_scores.variance").alias("variance"),
        F.expr(
            "struct(min(_scores.low) AS low, max(_scores.high) AS high, count(*) = 1 AS exact) AS _middle"
        ),
    )
    while not (
        pending_df := regions_df.where(
            "NOT _middle.exact AND _middle.low < _middle.high"
        )
    ).isEmpty():
        narrowed_df = join_on(
            regions_df,
            _narrow_median_range(shards_df, pending_df, region_keys),
            region_keys,
        )
        regions_df = materialise(
            narrowed_df.withColumn("_middle", F.coalesce("_next", "_middle")).drop(
                "_next"
            ),
            "regions",
        )
    return regions_df.withColumn("slope", F.expr("(_middle.low + _middle.high) / 2"))


def _build_scored_shards(
    stations_df: DataFrame,
    region_keys: Sequence[str],
    keys: Sequence[str],
    shard_pairs: int,
) -> DataFrame:
    """Return one row per shard, with its station points, counts, scores, and lower and upper median slopes."""
    is_valid = F.col("status") == OK
    n_pairs = F.when(is_valid, F.expr("n * (n - 1) DIV 2"))
    station_cost = F.coalesce(n_pairs, F.lit(1))
    with_shard_count_df = with_group_aggregates(
        stations_df,
        region_keys,
        F.ceil(F.sum(station_cost) / shard_pairs).alias("_shards"),
    )
    sharded_df = with_shard_count_df.withColumn(
        "_shard", F.pmod(F.xxhash64(*keys), "_shards")
    )
    return (
        repartition_for_compute(sharded_df, [*region_keys, "_shard"])
        .groupBy(*region_keys, "_shard")
        .agg(
            F.collect_list(F.when(is_valid, F.col(POINTS))).alias("_stations"),
            F.count_if(is_valid).alias("n_blocks"),
            F.count_if(~is_valid).alias("n_skipped"),
            F.sum(n_pairs).alias("_pairs"),
        )
        .withColumn(
            "_scores",
            F.arrow_udf(_score_batch, from_arrow_type(_SHARD_SCORES))("_stations"),
        )
    )


def _narrow_median_range(
    shards: DataFrame, regions_df: DataFrame, region_keys: Sequence[str]
) -> DataFrame:
    """Return each region's ``_next`` search range for the median.

    If the lower and upper median slopes share a histogram bucket, the range is that bucket.
    Otherwise it is exactly those two slopes.
    """
    bucket_type = (
        f"array<struct<{', '.join(f'{name}: double' for name in _BUCKET_FIELDS)}>>"
    )
    shard_histogram = F.arrow_udf(_histogram_batch, bucket_type)(
        "_stations", "_middle.low", "_middle.high"
    )
    ranges_df = regions_df.select(*region_keys, "_pairs", "_middle")
    pending_shards_df = skew_lookup_join(
        shards.select(*region_keys, "_shard", "_stations"),
        ranges_df,
        region_keys,
        "inner",
    )
    buckets_df = (
        repartition_for_compute(pending_shards_df, [*region_keys, "_shard"])
        .select(*region_keys, "_pairs", F.explode_outer(shard_histogram).alias("_part"))
        .groupBy(*region_keys, "_pairs", F.col("_part.bucket").alias("_bucket"))
        .agg(
            F.sum("_part.count").alias("_count"),
            F.min("_part.low").alias("_low"),
            F.max("_part.high").alias("_high"),
        )
        .withColumn(
            "_reached",
            F.sum("_count").over(Window.partitionBy(*region_keys).orderBy("_bucket")),
        )
    )
    median_buckets_df = buckets_df.groupBy(*region_keys).agg(
        F.expr(
            "min(struct(_low, _high)) FILTER (WHERE 2 * _reached >= _pairs) AS _first"
        ),
        F.expr(
            "min(struct(_low, _high)) FILTER (WHERE 2 * _reached > _pairs) AS _second"
        ),
    )
    bucket_range = F.expr(
        "named_struct('low', _first._low, 'high', _first._high, 'exact', false)"
    )
    exact_range = F.expr(
        "named_struct('low', _first._high, 'high', _second._low, 'exact', true)"
    )
    return median_buckets_df.select(
        *region_keys,
        F.when(F.expr("_first = _second"), bucket_range)
        .otherwise(exact_range)
        .alias("_next"),
    )
