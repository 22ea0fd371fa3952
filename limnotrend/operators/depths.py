"""Select the surface and bottom samples of each visit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import fits_broadcast, materialise
from limnotrend.operators.joins import MIN_HOT_KEY_ROWS, HotKeys, skew_lookup_join

SURFACE_LIMIT_M = 2.0


def _collect_visit_samples(
    samples: DataFrame, visit_keys: Sequence[str], depth_aggs: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [agg.alias(name) for name, agg in depth_aggs.items()]
    visits = samples.groupBy(*visit_keys).agg(*agg_exprs, F.count("*").alias("_rows"))
    # Small visits at a single known depth need no lookup entry. This covers nearly all river visits.
    lookup = visits.filter(
        f"_unknown OR _shallowest < _deepest OR _rows > {MIN_HOT_KEY_ROWS}"
    )
    if not fits_broadcast(lookup):
        # Materialise the lookup so its size is known and hot keys can be found without rescanning the samples.
        lookup = materialise(lookup, "visits")
    return lookup


def mark_layers(
    samples: DataFrame,
    visit_keys: Sequence[str],
    depth_col: str = "max_depth",
    surface_limit: float = SURFACE_LIMIT_M,
    ignore_unknown_depths: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Keep the shallowest and deepest samples of each visit, flagged with ``is_surface`` and ``is_bottom``.

    Ties are kept. Surface samples must be within ``surface_limit``. Unless ``ignore_unknown_depths`` is
    set, a null depth drops the whole visit, since that sample could be the shallowest or deepest.
    Set ``gathered`` if ``apply_per_key`` has already co-located the samples, to avoid another shuffle.
    """
    depth = F.col(depth_col)
    is_unknown = F.lit(False) if ignore_unknown_depths else depth.isNull()
    depth_aggs = {
        "_shallowest": F.min(depth),
        "_deepest": F.max(depth),
        "_unknown": F.max(is_unknown),
    }
    if gathered:
        visit_window = Window.partitionBy(*visit_keys)
        enriched = samples.withColumns(
            {name: agg.over(visit_window) for name, agg in depth_aggs.items()}
        )
    else:
        lookup = _collect_visit_samples(samples, visit_keys, depth_aggs)
        enriched = skew_lookup_join(
            samples.filter(depth.isNotNull()),
            lookup,
            visit_keys,
            hot=HotKeys(visit_keys, lookup, weight="_rows"),
        )
    layer_flags = {
        "is_surface": (depth == F.coalesce("_shallowest", depth))
        & (depth <= surface_limit),
        "is_bottom": depth == F.coalesce("_deepest", depth),
    }
    selected = enriched.withColumns(layer_flags).filter(
        "_unknown IS NOT TRUE AND (is_surface OR is_bottom)"
    )
    return selected.drop(*depth_aggs, "_rows")


def surface_samples(
    samples: DataFrame,
    visit_keys: Sequence[str],
    depth_col: str = "max_depth",
    gathered: bool = False,
) -> DataFrame:
    """Return the samples that ``mark_layers`` flags as surface samples."""
    return (
        mark_layers(samples, visit_keys, depth_col, gathered=gathered)
        .filter("is_surface")
        .drop("is_surface", "is_bottom")
    )
