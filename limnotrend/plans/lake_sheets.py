"""Join the lake chemistry, index and taxon sheets into one table of cleaned samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnotrend.cluster import (
    run_concurrently,
    materialise,
    get_shuffle_partition_count,
    repartition_small_scan,
    repartition_for_compute,
)
from limnotrend.functions.measurements import (
    DOUBTFUL,
    cell_state,
    cell_value,
    cell_values,
    regional_flag,
)
from limnotrend.functions.numeric import array_sum, round_decimals
from limnotrend.operators.columns import apply_across, columns_except, unpack_array
from limnotrend.operators.copies import COPIES, count_copies, repeat_rows
from limnotrend.operators.joins import HotKeys, append, skew_full_join
from limnotrend.operators.reshape import to_long
from limnotrend.operators.rules import apply_rules, find_duplicate_rules
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources import headers
from limnotrend.sources.schemas import (
    DEPTHS,
    INDICES,
    LAKE_MEASURES,
    LAKE_SHEETS,
    TAXA,
    TAXA_DEPTHS,
)
from limnotrend.sources.tables import read_table

__all__ = ["clean_measurements", "merge_overlapping_files", "lake_samples"]

INPUTS = [*LAKE_SHEETS, "corrections"]
SAMPLE_COLUMNS = [
    "sample_id",
    "site_id",
    "station_id",
    "station",
    "north",
    "east",
    "water_body_id",
    "sample_date",
    "sample_year",
    "sample_month",
    *DEPTHS,
    "remark",
    "regional",
]
BIOVOLUME_DECIMALS = 3

_SAMPLE_KEY = [name for name in SAMPLE_COLUMNS if name not in DEPTHS]
_JOIN_KEYS = ["sample", "depths"]
_NAME_COLUMNS = ["station_id", "station"]
_REPAIRED_COLUMNS = [*_NAME_COLUMNS, "water_body_id"]
_POSITION_COLUMNS = ["north", "east"]
# The duplicate count and both joins each partition and order by a prefix of this list, so they share one sort.
_SORT_COLUMNS = [
    "part",
    "sample_id",
    "sample",
    *_POSITION_COLUMNS,
    "after_taxa",
    "depths",
    "after_indices",
]


def _pack_sheet(
    sheet: DataFrame, depth_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Pack a sheet into ``sample`` and ``depths`` structs, plus extra columns such as an array of its values.

    Using a few packed columns keeps Spark's generated code for the shuffles small enough to compile.
    """
    sample_struct = F.expr(f"struct({', '.join(_SAMPLE_KEY)}) AS sample")
    depths_struct = F.expr(
        f"struct({depth_cols[0]} AS min_depth, {depth_cols[1]} AS max_depth) AS depths"
    )
    return sheet.select(sample_struct, depths_struct, *columns)


def _pack_sheet_with_source_file(
    sheet: DataFrame, depth_cols: Sequence[str], values: Column
) -> DataFrame:
    return _pack_sheet(
        sheet.withColumn("regional", regional_flag(F.col("source_file"))),
        depth_cols,
        values,
        "source_file",
    )


def _part(names: Sequence[Column | str], salt: Column) -> Column:
    """Return the shuffle key. Unless a station is salted, its rows are co-located and so compress well."""
    return F.xxhash64(*names, salt)


def _join_with_windows(rows: DataFrame, hot_stations: HotKeys) -> DataFrame:
    """Count duplicates and perform both joins with one shuffle and one sort of the widest table.

    Right-side rows sort before the rows that they join to. Each row's window frame therefore contains
    only its actual matches, and the cost is proportional to the output size.
    """

    def full_join(union_df: DataFrame, results_col: str, matches_col: str) -> DataFrame:
        is_right_side = F.isnotnull(results_col)
        order_col = f"after_{results_col}"
        key_window = Window.partitionBy(
            *_SORT_COLUMNS[: _SORT_COLUMNS.index(order_col)]
        )
        preceding_window = key_window.orderBy(order_col).rangeBetween(
            Window.unboundedPreceding, -1
        )
        unbounded_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        matches = F.collect_list(F.struct("depths", results_col, COPIES)).over(
            preceding_window
        )
        joined_df = union_df.withColumns(
            {
                matches_col: matches,
                "is_alone": F.min(is_right_side).over(unbounded_window),
            }
        )
        return joined_df.filter(~is_right_side | F.col("is_alone"))

    station_cols = [F.col("sample")[name] for name in _NAME_COLUMNS]
    salt = F.when(
        hot_stations.is_hot(station_cols),
        F.pmod(F.hash("sample"), get_shuffle_partition_count(rows.sparkSession)),
    ).otherwise(0)
    sort_flags = {
        f"after_{results_col}": F.isnull(results_col).cast("int")
        for results_col in ("taxa", "indices")
    }
    keys = {name: F.col("sample")[name] for name in ["sample_id", *_POSITION_COLUMNS]}
    # Every window would rebuild the whole struct for each row if it contained a floating-point field.
    sample_struct = F.struct(
        [f"sample.{name}" for name in _SAMPLE_KEY if name not in keys]
    )
    keyed_df = rows.withColumns(
        {
            "part": _part(station_cols, salt),
            "sample": sample_struct,
            **keys,
            **sort_flags,
        }
    )
    projected_df = keyed_df.select(
        *_SORT_COLUMNS, *columns_except(rows, *_SORT_COLUMNS)
    )
    if COPIES in rows.columns:
        counted_df = repartition_for_compute(
            projected_df, ["part"], hot_stations.sort_tasks
        )
    else:
        counted_df = count_copies(
            projected_df, "source_file", "part", hot_stations.sort_tasks
        )
    return (
        full_join(full_join(counted_df, "indices", "index"), "taxa", "taxon")
        # Flatten the struct here, because Spark 4.1 can lose a struct field when it prunes columns across the generators.
        .select(
            "part",
            *keys,
            "sample.*",
            "depths",
            "chemistry",
            "indices",
            "taxa",
            COPIES,
            "index",
            "taxon",
        )
        .withColumn("index", F.explode_outer("index"))
        .withColumn("taxon", F.explode_outer("taxon"))
    )


def _join_skewed_samples(rows: DataFrame) -> DataFrame:
    """Join samples that are too large for one task, using skew joins to spread each across many tasks."""

    def select_right_side(results_col: str, match_col: str, *keys: str) -> DataFrame:
        return rows.filter(F.isnotnull(results_col)).select(
            *keys, F.struct("depths", results_col, COPIES).alias(match_col)
        )

    with_indices_df = skew_full_join(
        rows.filter(F.isnotnull("chemistry")),
        select_right_side("indices", "index", *_JOIN_KEYS),
        _JOIN_KEYS,
    )
    joined_df = skew_full_join(
        materialise(with_indices_df, "large-samples"),
        select_right_side("taxa", "taxon", "sample"),
        ["sample"],
    )
    return joined_df.select(
        "sample.*", "depths", "chemistry", "indices", "taxa", COPIES, "index", "taxon"
    )


def _join_packed_sheets(
    sheets: Sequence[DataFrame], delivered: Sequence[DataFrame], rules: DataFrame | None
) -> DataFrame:
    """Full outer join the packed sheets: chemistry with indices on sample and depths, then with taxa on sample."""
    rows = append(sheets)
    hot_samples = HotKeys(["sample_id"], *delivered)
    stations = materialise(
        append(sheet.select(_NAME_COLUMNS) for sheet in delivered)
        .groupBy(_NAME_COLUMNS)
        .count(),
        "stations",
    )
    is_skewed = hot_samples.is_hot([F.col("sample.sample_id")])
    hot_stations = HotKeys(_NAME_COLUMNS, stations, weight="count")
    samples = _unpack_results(
        _join_with_windows(rows.filter(~is_skewed), hot_stations), "part"
    )
    result_dfs = [
        (
            samples
            if rules is None
            else _repair_identities_salted(samples, rules, stations, hot_stations)
        ).drop("part")
    ]
    if hot_samples.counts:
        skewed_df = (
            rows.filter(is_skewed)
            if COPIES in rows.columns
            else count_copies(rows.filter(is_skewed), "source_file")
        )
        skewed_df = materialise(skewed_df, "large-samples")
        samples = _unpack_results(_join_skewed_samples(skewed_df))
        result_dfs.append(
            samples
            if rules is None
            else repair_identities(samples, rules, skewed_df.select("sample.*"))
        )
    return append(result_dfs)


def _unpack_results(joined_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpack joined rows into one column per result."""
    coalesced_df = joined_df.selectExpr(
        *passthrough_cols,
        *_SAMPLE_KEY,
        *[
            f"coalesce(depths.{depth}, taxon.depths.{depth}) AS {depth}"
            for depth in DEPTHS
        ],
        "chemistry",
        "coalesce(indices, index.indices)[0] AS biovolume",
        "transform(coalesce(taxa, taxon.taxa), volume -> coalesce(volume, 0D)) AS taxa",
        f"coalesce({COPIES}, 1) * coalesce(index.{COPIES}, 1) * coalesce(taxon.{COPIES}, 1) AS {COPIES}",
    )
    taxa_sum = round_decimals(array_sum(F.col("taxa")), BIOVOLUME_DECIMALS)
    coalesced_df = coalesced_df.withColumn(
        "biovolume", F.coalesce("biovolume", taxa_sum)
    )
    wide_df = unpack_array(
        unpack_array(coalesced_df, "chemistry", LAKE_MEASURES), "taxa", TAXA
    )
    # Duplicates may differ in the sign of a zero. Adding 0 normalises -0.0, so it does not matter which one was kept.
    wide_df = apply_across(
        wide_df,
        [name for name, dtype in wide_df.dtypes if dtype == "double"],
        lambda value: value + 0.0,
    )
    return wide_df.selectExpr(
        *SAMPLE_COLUMNS, *LAKE_MEASURES, *INDICES, *TAXA, COPIES, *passthrough_cols
    )


def join_sheets(
    chemistry: DataFrame,
    indices: DataFrame,
    taxa: DataFrame,
    keep_doubtful: bool = False,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Return one row per combination of a sample's chemistry, index and taxon results, with a ``copies`` count.

    The taxon sheets have their own depths, so they join on the remaining keys and only fill in null
    depths. Unobserved taxa default to 0, and a missing biovolume falls back to the sum of the taxa.
    If correction ``rules`` are given, identities are then repaired as in ``repair_identities``.
    """
    sheets = [
        _pack_sheet_with_source_file(
            chemistry,
            DEPTHS,
            cell_values(LAKE_MEASURES, keep_doubtful).alias("chemistry"),
        ),
        _pack_sheet_with_source_file(
            indices, DEPTHS, cell_values(INDICES, keep_doubtful).alias("indices")
        ),
        _pack_sheet_with_source_file(
            taxa, TAXA_DEPTHS, cell_values(TAXA, keep_doubtful).alias("taxa")
        ),
    ]
    return _join_packed_sheets(sheets, [chemistry, indices, taxa], rules)


def join_merged_sheets(
    chemistry: DataFrame,
    indices: DataFrame,
    taxa: DataFrame,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_sheets``, for sheets with cleaned ``results`` keyed by header. Taxa without a column are still summed."""
    header_by_measure = headers.CHEMISTRY | headers.PLANKTON

    def extract_values(measures: Sequence[str]) -> Column:
        return F.transform(
            F.lit([header_by_measure[name] for name in measures]),
            lambda header: F.col("results")[header],
        )

    unknown_taxa = F.map_values(
        F.map_filter(
            "results",
            lambda header, _: ~header.isin([header_by_measure[name] for name in TAXA]),
        )
    )
    sheets = [
        _pack_sheet(
            chemistry, DEPTHS, extract_values(LAKE_MEASURES).alias("chemistry"), COPIES
        ),
        _pack_sheet(indices, DEPTHS, extract_values(INDICES).alias("indices"), COPIES),
        _pack_sheet(
            taxa,
            DEPTHS,
            F.concat(extract_values(TAXA), unknown_taxa).alias("taxa"),
            COPIES,
        ),
    ]
    return _join_packed_sheets(sheets, [chemistry, indices, taxa], rules)


def repair_identities(
    samples: DataFrame, rules: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Apply the lake correction rules. Water bodies are looked up by the original, uncorrected station id.

    Hot station keys are detected in the ``delivered`` rows, which are cheaper to read than the samples.
    """
    rule_sets_by_key = {
        "station_id": {"water_body_id": "water_body", "station_id": "lake_id"},
        "station": {"station": "lake_name"},
    }
    for key, rule_sets in rule_sets_by_key.items():
        hot_keys = HotKeys([key], delivered)
        samples = apply_rules(
            samples, rules, key, rule_sets, hot=hot_keys, told_apart_by=samples.columns
        )
    return samples


def _repair_identities_salted(
    samples: DataFrame, rules: DataFrame, stations: DataFrame, hot_stations: HotKeys
) -> DataFrame:
    """Repair each distinct source station once and replicate the correction to every ``part`` holding its samples."""
    original_key = F.struct(*_NAME_COLUMNS)
    max_salt = get_shuffle_partition_count(samples.sparkSession) - 1
    salts = F.sequence(F.lit(0), F.when(hot_stations.is_hot(), max_salt).otherwise(0))
    shuffle_keys = F.transform(salts, lambda salt: _part(_NAME_COLUMNS, salt))
    keyed_df = stations.withColumns(
        {
            "delivered": original_key,
            "parts": shuffle_keys,
            "water_body_id": F.lit(None).cast("string"),
        }
    )
    # Stations can collide on a shuffle key, so look up corrections by the exact station id and name.
    correction_map = F.map_from_entries(
        F.collect_set(F.struct("delivered", F.struct(*_REPAIRED_COLUMNS)))
    ).alias("outcomes")
    repaired_df = repair_identities(keyed_df, rules, stations).withColumn(
        "part", F.explode("parts")
    )
    lookup_df = (
        repartition_for_compute(repaired_df, ["part"], hot_stations.sort_tasks)
        .groupBy("part")
        .agg(correction_map)
    )
    joined_df = samples.join(lookup_df.hint("shuffle_hash"), "part", "left")
    joined_df = joined_df.withColumn("outcome", F.col("outcomes")[original_key])
    return joined_df.withColumns(
        {name: F.coalesce(f"outcome.{name}", name) for name in _REPAIRED_COLUMNS}
    ).select(samples.columns)


def get_samples(run: Run, stored: bool = True) -> DataFrame:
    """Return the lake samples shared by the chemistry, plankton and export jobs, with duplicates counted in ``copies``.

    They are written once: later jobs with the same output folder reuse them until an input changes.
    """

    def build() -> DataFrame:
        *sheets, rules = run.inputs(INPUTS)
        if run.has_folded_sheets:
            return join_merged_sheets(*sheets, rules)
        return join_sheets(
            repartition_small_scan(sheets[0]),
            *sheets[1:],
            run.method.keep_doubtful,
            rules,
        )

    return (run.table if stored else run.step)("lake_samples", build, INPUTS)


def clean_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the result state and parsed numeric value of every lake chemistry cell."""
    sheet = repartition_small_scan(read_table(spark, input_dir, "lake_chemistry"))
    id_cols = ["sample_id", "source_file", "regional"]
    flagged_df = sheet.withColumn("regional", regional_flag(F.col("source_file")))
    cell = F.col("cell")
    cells = to_long(flagged_df, id_cols, LAKE_MEASURES, "measure", "cell")
    cells = cells.withColumns({"state": cell_state(cell), "value": cell_value(cell)})
    value_with_doubtful = F.when(
        F.col("state") == DOUBTFUL, cell_value(cell, keep_doubtful=True)
    ).otherwise(F.col("value"))
    return cells.withColumn("value_with_doubtful", value_with_doubtful).drop("cell")


def merge_overlapping_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the lake chemistry files, deduplicating resent samples while preserving replicates."""
    sheet = repartition_small_scan(read_table(spark, input_dir, "lake_chemistry"))
    deduplicated_df = count_copies(
        _pack_sheet_with_source_file(
            sheet, DEPTHS, cell_values(LAKE_MEASURES).alias("results")
        ),
        "source_file",
    )
    rows = repeat_rows(deduplicated_df).select("sample.*", "depths.*", "results")
    return unpack_array(rows, "results", LAKE_MEASURES).selectExpr(
        *SAMPLE_COLUMNS, *LAKE_MEASURES
    )


def lake_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Merge the lake chemistry and plankton sheets into one sample table with repaired station identities.

    Also produces the ``repeated_rules`` table, which reports correction rules that map the same old value more than once.
    """
    run = Run(spark, input_dir, output_dir, method)
    duplicate_rules = find_duplicate_rules(run.input("corrections"))
    samples, _ = run_concurrently(
        spark,
        [
            lambda: get_samples(run),
            lambda: run.table("repeated_rules", lambda: duplicate_rules),
        ],
    )
    return repeat_rows(samples)
