"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Each document has a deterministic hash, ``draw``. A source is repeated for as many full passes as its
target allows, and documents that hash below the source's threshold are included once more. The threshold
is found by refining histograms of size by hash: each iteration splits only the bucket containing the target.
Sampling is monotonic in the budget, so the mix for a smaller budget is a subset of that for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import quote_column_name
from limnotrend.llm.corpus import count_words, id_as_long, text_or_empty
from limnotrend.operators.joins import append, join_on, skew_lookup_join

_DRAW_BITS = 60
_BUCKET_BITS = 12
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_on(sources, weight_lookup, ["source"]).fillna(0.0, ["weight"])

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = sources.orderBy(F.asc_nulls_last("source")).withColumn(
            "place", F.monotonically_increasing_id()
        )
        indexed = materialise(indexed, "sources").withColumn(
            "part", F.shiftright("place", _ROW_BITS)
        )
        offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
        partition_offsets = (
            indexed.groupBy("part").count().select("part", offset.alias("earlier"))
        )
        rank = F.col("earlier") + F.col("place") % (1 << _ROW_BITS)
        weight = F.lit([float(value) for value in cycle])[
            (rank % len(cycle)).cast("int")
        ]
        return indexed.join(partition_offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


class Mix:
    """A corpus sampling plan for one or more budgets, each given as a multiple of the corpus size.

    Each budget is allocated to sources by weight. Targets are capped at ``max_repeats`` times the source
    size, and the excess is redistributed by weight. Each source meets its target to within half a document.
    ``size`` is the document size and defaults to the word count. Results are deterministic regardless of partitioning.

    A null source is its own group, null text is treated as empty, and a null size as 0. Sources of size 0 are
    not sampled. Rows with the same id and text share a hash, so they count as one document in the bound above.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budgets: Sequence[float],
        max_repeats: int = 2,
        seed: int = 0,
        size: Column | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        if not budgets or min(budgets) < 0 or max_repeats < 1:
            raise ValueError(
                "A mix needs budgets of at least 0, and at least one pass over each source."
            )
        self._docs = docs
        self._budgets = set(map(float, budgets))
        self._max_repeats = max_repeats
        sample_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_as_long(id_col), text_or_empty(text_col)),
            64 - _DRAW_BITS,
        )
        self._keys = F.col(quote_column_name(source_col)).cast("string").alias(
            "source"
        ), sample_hash.alias("draw")
        size = (
            count_words(text_or_empty(text_col))
            if size is None
            else F.coalesce(size.cast("long"), F.lit(0))
        )
        self._sizes = materialise(
            docs.select(
                id_as_long(id_col).alias("doc_id"), size.alias("size"), *self._keys
            ),
            "sizes",
        )
        sources = materialise(
            weights(
                self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            "weights",
        )
        targets = append(
            _allocate_budget(sources, budget, max_repeats) for budget in self._budgets
        )
        self._thresholds = _find_thresholds(self._sizes, targets)

    def thresholds(self, budget: float) -> DataFrame:
        """Return each source's ``source_size``, ``target``, number of full ``passes`` and hash ``threshold``."""
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {sorted(self._budgets)}, not for {budget}."
            )
        return self._thresholds.filter(F.col("budget") == budget).drop("budget")

    def counts(self, budget: float) -> DataFrame:
        """Return ``doc_id``, ``size``, source statistics and the number of ``copies`` for every row, sampled or not."""
        with_copies = self._count_copies(self._sizes, budget)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def rows(self, budget: float) -> DataFrame:
        """Return the sampled rows with all columns, unioned pass by pass to keep a document's copies apart."""
        with_copies = self._count_copies(
            self._docs.select(F.struct("*").alias("row"), *self._keys), budget
        )
        return append(
            with_copies.filter(F.col("copies") > pass_index)
            for pass_index in range(self._max_repeats)
        ).select("row.*")

    def _count_copies(self, df: DataFrame, budget: float) -> DataFrame:
        with_thresholds = skew_lookup_join(df, self.thresholds(budget), ["source"])
        return with_thresholds.withColumn(
            "copies",
            F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long"),
        )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the size per unit weight until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(weight * size_per_weight, cap.cast("double"))
            return sources.select(
                "source",
                F.lit(budget).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each target's boundary bucket to a single hash, including it if that brings the size closer to the target."""
    remainder = F.try_mod("target", "source_size")
    passes = F.round(F.try_divide(F.col("target") - remainder, "source_size")).cast(
        "long"
    )
    pending = targets.withColumns(
        {"passes": passes, "rest": remainder, "prefix": F.lit(0).cast("long")}
    )
    zero = F.lit(0).cast("long")
    resolved = [
        targets.filter("source_size = 0").withColumns(
            {"passes": zero, "threshold": zero}
        )
    ]
    pending = pending.filter("source_size > 0")
    candidates = sizes.filter("size > 0")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialise(
            _find_boundary_buckets(candidates, pending, shift), "mix-boundaries"
        )
        threshold = F.col("draw") + (2 * F.col("rest") > F.col("size")).cast("long")
        resolved.append(
            boundaries.filter("settled").select(
                *targets.columns, "passes", threshold.alias("threshold")
            )
        )
        pending = boundaries.filter("NOT settled").select(*pending.columns)
        if pending.isEmpty():
            break
        prefixed = sizes.filter("size > 0").withColumn(
            "prefix", F.shiftright("draw", shift)
        )
        candidates = join_on(prefixed, pending, ["source", "prefix"], "semi")
    return append(resolved)


def _find_boundary_buckets(
    candidates: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending target's bucket and return the sub-bucket where the cumulative size first exceeds the remainder."""
    histogram = candidates.groupBy(
        "source", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("draw"),
        (F.min("draw") == F.max("draw")).alias("settled"),
    )
    histogram = histogram.withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
    buckets = join_on(histogram, pending, ["source", "prefix"], "inner")
    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("size")
    refined = buckets.withColumns(
        {"rest": F.col("rest") - preceding_size, "prefix": F.col("bucket")}
    )
    return refined.filter("rest >= 0 AND rest < size")
