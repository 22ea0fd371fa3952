"""Manually maintained correction rules, with columns ``rule_no``, ``rule_set``, ``old_value`` and ``new_value``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.operators.joins import (
    HotKeys,
    join_on,
    skew_lookup_join,
    with_group_aggregates,
)


def apply_rules(
    df: DataFrame,
    rules_df: DataFrame,
    key: str,
    rule_set_by_column: Mapping[str, str],
    lists: Sequence[str] = (),
    hot: HotKeys | None = None,
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules whose old value matches ``key``, overwriting the columns in ``rule_set_by_column``.

    Rules match the original key and apply once, so two ids can be swapped and chains are not
    followed. If several rules share an old value, the first with a non-null new value takes precedence.
    Each rule set in ``lists`` adds a boolean column of the same name indicating whether it contains the key.

    All rule sets share one ``skew_lookup_join``, which receives ``hot`` and ``told_apart_by``.
    """
    rule_set = F.col("rule_set")
    new_value_cols = {
        column: f"_new_{index}" for index, column in enumerate(rule_set_by_column)
    }
    lookup_df = (
        rules_df.filter(rule_set.isin(*rule_set_by_column.values(), *lists))
        .groupBy("old_value")
        .agg(
            *[
                _effective_new_value(rule_set == name).alias(new_value_cols[column])
                for column, name in rule_set_by_column.items()
            ],
            *[F.max(rule_set == name).alias(name) for name in lists],
        )
    )
    output_cols = {
        column: F.coalesce(new_value_col, column)
        for column, new_value_col in new_value_cols.items()
    }
    output_cols |= {name: F.coalesce(name, F.lit(False)) for name in lists}
    joined_df = skew_lookup_join(
        df, lookup_df, {key: "old_value"}, hot=hot, told_apart_by=told_apart_by
    )
    return joined_df.withColumns(output_cols).drop(*new_value_cols.values())


def _effective_new_value(condition: Column) -> Column:
    return F.min_by(
        "new_value", F.when(condition & F.isnotnull("new_value"), F.col("rule_no"))
    )


def rewrite_column(
    df: DataFrame,
    rules_df: DataFrame,
    column: str,
    rule_set: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace old ids or names in one column."""
    return apply_rules(df, rules_df, column, {column: rule_set}, hot=hot)


def flag_listed(
    df: DataFrame,
    rules_df: DataFrame,
    column: str,
    rule_set: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column, named after the rule set, indicating whether the value is listed in that set."""
    return apply_rules(df, rules_df, column, {}, [rule_set], hot)


def drop_listed(
    df: DataFrame, rules_df: DataFrame, column: str, rule_set: str
) -> DataFrame:
    """Drop the rows whose value is listed in the rule set."""
    return join_on(
        df,
        rules_df.filter(F.col("rule_set") == rule_set),
        {column: "old_value"},
        "anti",
    )


def find_duplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Return the old values duplicated within a rule set, with the new value that takes effect."""
    return (
        rules_df.groupBy("rule_set", "old_value")
        .agg(
            F.count("*").alias("n_rules"),
            _effective_new_value(F.lit(True)).alias("new_value"),
        )
        .filter("n_rules > 1")
    )


def flag_interactions(rules_df: DataFrame) -> DataFrame:
    """Flag how each rewrite rule interacts with the other rules in its set.

    ``shadowed``: an earlier rule has the same old value. ``chained``: another rule rewrites its new
    value. ``swapped``: another rule has the inverse mapping. ``merged``: a different old value maps to
    the same new value. The flags are derived from aggregates to avoid a pairwise self-join.
    """
    old_keys = ["rule_set", "old_value"]
    new_keys = ["rule_set", "new_value"]
    old_value_stats_df = rules_df.groupBy(*old_keys).agg(
        F.min("rule_no").alias("first_rule"), F.count("*").alias("n_onward")
    )
    mapping_counts_df = rules_df.groupBy(*old_keys, "new_value").agg(
        F.count("*").alias("n_opposite")
    )

    flagged_df = with_group_aggregates(
        rules_df, new_keys, (F.min("old_value") != F.max("old_value")).alias("merged")
    )
    flagged_df = skew_lookup_join(
        flagged_df, old_value_stats_df.drop("n_onward"), old_keys
    )
    flagged_df = skew_lookup_join(
        flagged_df,
        old_value_stats_df.drop("first_rule"),
        dict(zip(new_keys, old_keys, strict=True)),
    )
    flagged_df = skew_lookup_join(
        flagged_df,
        mapping_counts_df,
        {"rule_set": "rule_set", "new_value": "old_value", "old_value": "new_value"},
    )
    self_match_count = (F.col("old_value") == F.col("new_value")).cast("int")
    return flagged_df.fillna({"n_onward": 0, "n_opposite": 0}).select(
        *rules_df.columns,
        (F.col("first_rule") < F.col("rule_no")).alias("shadowed"),
        (F.col("n_onward") > self_match_count).alias("chained"),
        (F.col("n_opposite") > self_match_count).alias("swapped"),
        "merged",
    )
