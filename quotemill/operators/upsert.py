"""Upserts by key, with stable surrogate ids."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_STRIPES = 16_384
STORED_PREFIX = "_stored_"
STRIPE_COLUMN = "_stripe"


class Surrogate(NamedTuple):
    """A surrogate id column and its high-water mark, an upper bound on the ids assigned so far."""

    column: str
    last_id: int


def stored(column: str) -> Column:
    """Reference a column of the matched target row in an `on_match` expression."""
    return F.col(STORED_PREFIX + column)


def keep_stored_when(condition: Column, columns: Sequence[str]) -> dict[str, Column]:
    """Build an `on_match` mapping that keeps the target's `columns` where `condition` is true."""
    return {
        name: F.when(condition, stored(name)).otherwise(F.col(name)) for name in columns
    }


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Column] | None = None,
    surrogate: Surrogate | None = None,
) -> DataFrame:
    """Return `target_df` with `changes_df` upserted into it. Expects one change per key.

    A change overwrites every column, even with nulls, unless `on_match` maps the column to an
    expression over the incoming and `stored` values. Matched rows keep their surrogate ids.

    The result is evenly range-partitioned and sorted by key. Spark reads both inputs an extra time
    to sample the range bounds, so materialize changes that are expensive to compute.
    """
    keys, on_match = list(keys), dict(on_match or {})
    if surrogate:
        changes_df = assign_surrogate_ids(changes_df, keys, surrogate)
        on_match[surrogate.column] = stored(surrogate.column)

    def merge_column(name: str) -> Column:
        if name in keys or name not in on_match:
            return F.col(name)
        return (
            F.when(F.col("_is_match"), on_match[name])
            .otherwise(F.col(name))
            .alias(name)
        )

    return _match_changes(target_df, changes_df, keys).select(
        *map(merge_column, target_df.columns)
    )


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], surrogate: Surrogate
) -> DataFrame:
    """Assign each row a unique id greater than `surrogate.last_id`.

    Keys are hashed into stripes, and stripe s uses offsets s, s + ID_STRIPES, s + 2 * ID_STRIPES
    and so on. Tasks don't need each other's row counts, and a retried task assigns the same ids.
    """
    striped_df = df if STRIPE_COLUMN in df.columns else repartition_by_stripe(df, keys)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(STRIPE_COLUMN).orderBy(*keys))
        .cast("bigint")
        - 1
    )
    new_id = row_index * ID_STRIPES + F.col(STRIPE_COLUMN) + surrogate.last_id + 1
    return striped_df.withColumn(surrogate.column, new_id).drop(STRIPE_COLUMN)


def repartition_by_stripe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add and repartition by `STRIPE_COLUMN`, so per-key work and id assignment share a shuffle."""
    return df.withColumn(
        STRIPE_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(ID_STRIPES))
    ).repartition(STRIPE_COLUMN)


def _match_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Emulate a full outer join of target and changes, flagging matched rows with `_is_match`.

    A real join would hash-partition the keys, requiring another shuffle on write. As in a join,
    null keys never match, and each duplicate on one side matches the single row on the other.
    """
    is_change = F.col("_is_change")
    combined_df = target_df.withColumn("_is_change", F.lit(False)).unionByName(
        changes_df.withColumn("_is_change", F.lit(True)), allowMissingColumns=True
    )
    value_cols = [
        name for name in combined_df.columns if name not in (*keys, "_is_change")
    ]
    key_window = Window.partitionBy(*keys).orderBy(is_change)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_both_sides = F.min(is_change).over(full_window) != F.max(is_change).over(
        full_window
    )
    flagged_df = combined_df.repartitionByRange(*keys).select(
        "*",
        reduce(operator.and_, map(F.isnotnull, keys), has_both_sides).alias(
            "_is_match"
        ),
        F.lead(is_change).over(key_window).isNull().alias("_is_last"),
        *[
            F.first(name).over(full_window).alias(f"_first_{name}")
            for name in value_cols
        ],
        *[F.last(name).over(full_window).alias(f"_last_{name}") for name in value_cols],
    )
    is_overwritten = F.col("_is_match") & ~is_change
    value_exprs = {}
    for name in value_cols:
        value_exprs[name] = F.when(is_overwritten, F.col(f"_last_{name}")).otherwise(
            F.col(name)
        )
        value_exprs[STORED_PREFIX + name] = F.when(
            is_change, F.col(f"_first_{name}")
        ).otherwise(F.col(name))
    return flagged_df.filter("NOT (_is_match AND _is_last)").withColumns(value_exprs)
