"""Filter URLs by the empirical-Bayes reputation of their hosts. Only built-in functions are used.

A host's share of bad pages has a beta prior around that of its registered domain, which has one
around that of its suffix, which has one around the share in all pages. How much each prior counts
is estimated from how much the groups of that level really differ. So a host with few labelled pages
is judged by its relatives, and one with many by itself.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import let
from limnotrend.llm.corpus import id_as_long, text_or_empty
from limnotrend.llm.urls import (
    Rule,
    extract_registered_domain,
    extract_host,
    match_longest_rule,
    extract_path,
    normalise_host,
    extract_public_suffix,
)
from limnotrend.operators.joins import skew_lookup_join

# Words typical of gambling, drug, adult and link-farm pages.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

_LEVELS = ("suffix", "domain", "site")
# A prior counts as this many pages: at least, where the data cannot tell, and at most.
_WEAKEST, _UNKNOWN, _STRONGEST = 1.0, 2.0, 1000.0
_GRID_CELLS, _GRID_STEP = 160, 0.07


def mentions_any(text: Column, terms: Iterable[str] = SPAM_TERMS) -> Column:
    """A weak label for crawls without reviewed pages: whether a text holds any of the words. Null for a null text."""
    return text.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, terms))})\b")


def fit_reputations(
    pages: DataFrame,
    is_bad: Column,
    confidence: float = 0.95,
    suffixes: Iterable[str] = (),
    url_col: str = "url",
) -> DataFrame:
    """For every ``site`` in the pages, its labelled pages ``n`` and ``n_bad``, and its posterior share of bad pages.

    The posterior is a beta distribution with the mean ``bad_rate`` and the weight of ``evidence``
    pages. With the given ``confidence``, the share is at least ``bad_rate_low``. Pages for which
    ``is_bad`` is null are unlabelled, and repeated rows count again. URLs without a host form the empty site.
    """
    outcomes = pages.select(
        normalise_host(extract_host(text_or_empty(url_col))).alias("site"),
        is_bad.alias("is_bad"),
    )
    sites = outcomes.groupBy("site").agg(
        F.count("is_bad").alias("n"), F.count_if("is_bad").alias("n_bad")
    )
    sites = sites.withColumn("suffix", extract_public_suffix(F.col("site"), suffixes))
    sites = materialise(
        sites.withColumn(
            "domain", extract_registered_domain(F.col("site"), F.col("suffix"))
        ),
        "site-outcomes",
    )

    totals = F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
    n, n_bad = (total or 0 for total in sites.agg(*totals).first())
    above = {
        "above_n": n,
        "above_bad": n_bad,
        "above_prior": 0.5,
        "above_strength": _WEAKEST,
    }
    groups = (
        sites.groupBy("suffix")
        .agg(*totals)
        .withColumns({name: F.lit(value) for name, value in above.items()})
    )
    for depth in range(1, len(_LEVELS)):
        parents = _with_prior(groups).select(
            *_LEVELS[:depth], "n", "n_bad", "prior", "strength"
        )
        children = sites.groupBy(*_LEVELS[: depth + 1]).agg(*totals)
        groups = materialise(
            skew_lookup_join(
                children, parents.toDF(*_LEVELS[:depth], *above), _LEVELS[:depth]
            ),
            "url-groups",
        )

    evidence = F.col("strength") + F.col("n")
    bad_rate = (F.col("strength") * F.col("prior") + F.col("n_bad")) / evidence
    posterior = bad_rate.alias("bad_rate"), evidence.alias("evidence")
    rated = _with_prior(groups).select(
        "site", "domain", "suffix", "n", "n_bad", *posterior
    )
    low = _beta_quantile(F.col("bad_rate"), F.col("evidence"), 1 - confidence)
    return materialise(rated.withColumn("bad_rate_low", low), "reputations")


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Iterable[Rule] = (),
    max_bad_rate: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """For every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``.

    The longest rule that fits decides. Without one, a page is blocked if even the lower bound of its
    site's bad rate is above ``max_bad_rate``; a site without a reputation is allowed. A null URL, or
    one without ``://``, has an empty host and path. Repeated rows are judged alike, and no rows give no rows.
    """
    judged = _add_verdicts(
        pages,
        id_as_long(id_col).alias("page_id"),
        reputations,
        rules,
        max_bad_rate,
        url_col,
    )
    return judged.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def drop_blocked(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Iterable[Rule] = (),
    max_bad_rate: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """The rows that ``judge_urls`` allows, with all their columns unchanged."""
    judged = _add_verdicts(
        pages, F.struct("*").alias("row"), reputations, rules, max_bad_rate, url_col
    )
    return judged.filter("verdict = 'allow'").select("row.*")


def _add_verdicts(
    pages: DataFrame,
    payload: Column,
    reputations: DataFrame,
    rules: Iterable[Rule],
    max_bad_rate: float,
    url_col: str,
) -> DataFrame:
    parts = pages.select(
        payload,
        extract_host(text_or_empty(url_col)).alias("host"),
        extract_path(text_or_empty(url_col)).alias("path"),
    )
    rates = reputations.select("site", "bad_rate", "bad_rate_low")
    rated = skew_lookup_join(
        parts.withColumn("site", normalise_host(F.col("host"))), rates, ["site"]
    )
    by_rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return rated.withColumns(
        {
            "rule": by_rule["rule"],
            "verdict": F.coalesce(by_rule["verdict"], by_reputation),
        }
    )


def _with_prior(groups: DataFrame) -> DataFrame:
    """A group's ``prior`` is its parent's posterior mean without the group's own pages, which would count twice."""
    other_bad = F.col("above_bad") - F.col("n_bad")
    others = F.col("above_n") - F.col("n")
    prior = (F.col("above_strength") * F.col("above_prior") + other_bad) / (
        F.col("above_strength") + others
    )
    return groups.withColumns(
        {"prior": prior, "strength": F.lit(_estimate_prior_strength(groups))}
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """The sum of a level's beta parameters, by the method of moments (Kleinman 1973).

    The squared deviations of groups from their parents are compared with what chance alone would
    give, and with what fully alike pages within each group would add to that.
    """
    n, above_n = F.col("n"), F.col("above_n")
    rate = F.try_divide("above_bad", above_n)
    by_chance = rate * (1 - rate) * (1 - n / above_n)
    deviation = n * (F.col("n_bad") / n - rate) ** 2
    found, expected, room = (
        groups.filter(n > 0)
        .agg(*map(F.sum, [deviation, by_chance, by_chance * (n - 1)]))
        .first()
    )
    if not room:
        return _UNKNOWN
    likeness = max((found - expected) / room, 1 / (_STRONGEST + 1))
    return max(1 / likeness - 1, _WEAKEST)


def _beta_quantile(mean: Column, evidence: Column, share: float) -> Column:
    """A quantile of a beta distribution, by summing its density over log odds in cells that widen outwards."""
    mean = F.least(F.greatest(mean, F.lit(1e-12)), F.lit(1 - 1e-12))

    def from_middle(cells: Column) -> Column:
        return (cells - _GRID_CELLS / 2) * _GRID_STEP

    def log_odds(cells: Column) -> Column:
        return F.log(mean / (1 - mean)) + F.sinh(from_middle(cells)) / F.sqrt(
            evidence * mean * (1 - mean)
        )

    def log_density(at: Column) -> Column:
        return evidence * (
            mean * at - F.greatest(at, F.lit(0.0)) - F.log1p(F.exp(-F.abs(at)))
        )

    def mass(cell: Column) -> Column:
        below_peak = let(log_odds(cell + 0.5), log_density) - log_density(
            F.log(mean / (1 - mean))
        )
        return F.exp(below_peak) * F.cosh(from_middle(cell + 0.5))

    def advance(walk: Column, cell: Column) -> Column:
        covered = (
            F.when(walk["left"] <= 0, 0.0)
            .when(walk["left"] >= cell, 1.0)
            .otherwise(walk["left"] / cell)
        )
        return F.struct(
            (walk["left"] - cell).alias("left"),
            (walk["cells"] + covered).alias("cells"),
        )

    def cells_below(masses: Column) -> Column:
        wanted = share * F.aggregate(
            masses, F.lit(0.0), lambda total, cell: total + cell
        )
        return F.aggregate(
            masses, F.struct(wanted.alias("left"), F.lit(0.0).alias("cells")), advance
        )["cells"]

    masses = F.transform(F.sequence(F.lit(0), F.lit(_GRID_CELLS - 1)), mass)
    return 1 / (1 + F.exp(-log_odds(let(masses, cells_below))))
