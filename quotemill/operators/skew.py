"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys, letting hot keys be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The join would otherwise reuse the aggregate's partitioning, so the aggregate is
    rebalanced, at the cost of shuffling one row per key.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def skew_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose keys exist in `other_df`. Both sides may be skewed."""
    return skew_join_aggregate(df, other_df.select(*keys).distinct(), keys, "left_semi")
