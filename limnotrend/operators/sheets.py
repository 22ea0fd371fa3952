"""Merge rows from sheets that have different measure columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import let
from limnotrend.operators.copies import COPIES
from limnotrend.operators.joins import HotKeys, skew_lookup_join

_FEW_VERSIONS_THRESHOLD = 16


def merge_compatible_rows(
    df: DataFrame, keys: Sequence[str], results_col: str, source_col: str
) -> DataFrame:
    """Merge rows with the same sample keys that match on every measure their sheets have in common.

    ``results_col`` maps each measure column of the row's sheet to its value. An empty cell is null
    and only matches another null. Sources are processed in order: each row is merged into the first
    compatible earlier row, or kept as a separate conflicting version if there is none.
    ``copies`` is the maximum count in any single source, as in ``count_copies``.

    Duplicates are counted before rows are collected into arrays. Rows can only merge if they match on
    the measures common to all sheets of their sample, so a skewed sample with many versions (e.g. all
    rows with blank metadata) is also grouped by those values to distribute it across tasks.
    """
    entries = F.sort_array(F.map_entries(results_col)).alias("_entries")
    source_counts = (
        df.groupBy(*keys, entries, source_col).count().groupBy(*keys, "_entries")
    )
    distinct = materialise(
        source_counts.agg(
            F.min(source_col).alias("_source"), F.max("count").alias(COPIES)
        ),
        "versions",
    )
    shared_entries = F.filter(
        "_entries", lambda entry: F.array_contains("_shared", entry["key"])
    )
    versions = (
        _with_shared_measures(distinct, keys)
        .groupBy(*keys, shared_entries)
        .agg(
            F.sort_array(F.collect_list(F.struct("_source", "_entries", COPIES))).alias(
                "_versions"
            )
        )
    )
    ordered = F.transform(
        "_versions",
        lambda row: _version_struct(F.map_from_entries(row["_entries"]), row[COPIES]),
    )
    merged = let(
        ordered,
        lambda arr: F.aggregate(
            F.slice(arr, 2, F.size(arr)), F.slice(arr, 1, 1), _merge_version
        ),
    )
    return versions.select(*keys, F.inline(merged)).withColumnRenamed(
        "results", results_col
    )


def _with_shared_measures(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join in ``_shared_measures``, counting versions by key hash first so only skewed samples are exploded."""
    hashed = versions.withColumn("_hash", F.xxhash64(*keys))
    hot_keys = materialise(
        hashed.groupBy("_hash")
        .count()
        .filter(F.col("count") > _FEW_VERSIONS_THRESHOLD),
        "crowded-samples",
    )
    if hot_keys.isEmpty():
        return versions.withColumn("_shared", F.lit(None).cast("array<string>"))
    candidates = skew_lookup_join(
        hashed,
        hot_keys,
        ["_hash"],
        "semi",
        HotKeys(["_hash"], hot_keys, weight="count"),
    )
    return skew_lookup_join(versions, _shared_measures(candidates, keys), keys)


def _shared_measures(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the measures common to all versions as ``_shared``, for each sample above the version threshold."""
    # Append a null sentinel measure to every version; its count is the number of versions.
    measures = F.explode(
        F.array_append(F.col("_entries")["key"], F.lit(None).cast("string"))
    ).alias("measure")
    counts = (
        versions.select(*keys, measures)
        .groupBy(*keys, "measure")
        .count()
        .groupBy(*keys)
    )
    samples = counts.agg(
        F.max("count").alias("_versions"),
        F.collect_list(F.struct("measure", "count")).alias("_all"),
    )
    shared = F.array_compact(
        F.filter("_all", lambda entry: entry["count"] == F.col("_versions"))["measure"]
    )
    return samples.filter(F.col("_versions") > _FEW_VERSIONS_THRESHOLD).select(
        *keys, shared.alias("_shared")
    )


def _version_struct(results: Column, copies: Column) -> Column:
    return F.struct(results.alias("results"), copies.alias(COPIES))


def _merge_version(merged: Column, new: Column) -> Column:
    def is_compatible(old: Column) -> Column:
        shared = F.array_intersect(
            F.map_keys(old["results"]), F.map_keys(new["results"])
        )
        return F.forall(
            shared,
            lambda measure: old["results"][measure].eqNullSafe(new["results"][measure]),
        )

    def combine(old: Column) -> Column:
        results = F.map_zip_with(
            old["results"],
            new["results"],
            lambda _, left, right: F.coalesce(left, right),
        )
        return _version_struct(results, F.greatest(old[COPIES], new[COPIES]))

    def upsert(match_pos: Column) -> Column:
        updated = F.transform(
            merged,
            lambda old, index: F.when(index + 1 == match_pos, combine(old)).otherwise(
                old
            ),
        )
        return F.when(match_pos > 0, updated).otherwise(F.concat(merged, F.array(new)))

    return let(F.array_position(F.transform(merged, is_compatible), True), upsert)
