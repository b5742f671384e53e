"""Top-N, first, last and median per group. Each group is reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Column | str, *, by_sorting: bool = False
) -> DataFrame:
    """Return each group's row with the largest `order`, or null values if `order` is all null.

    `by_sorting` is cheaper when groups are small and the next step needs them sorted by key anyway.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if by_sorting:
        values = [
            F.when(F.isnotnull(order), F.col(name)).alias(name) for name in value_cols
        ]
        return top_n_per_group(df, keys, [F.desc(order)], 1, "_place").select(
            *keys, *values
        )
    return df.groupBy(*keys).agg(
        *[F.max_by(name, order).alias(name) for name in value_cols]
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return each group's row with the smallest `order`."""
    values = [
        F.min_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*values)


def approx_median(
    df: DataFrame, keys: Sequence[str], column: str, bin_width: float
) -> DataFrame:
    """Approximate the median of each group's positive values, within `bin_width` on a log scale.

    Values are counted in a log-scale histogram, so only bins are sorted regardless of group size.
    This is several times faster than a quantile sketch on many small groups, and the result is
    independent of row order. `value_count` is the number of positive values.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_count").over(group_window.orderBy("_bin"))
    return (
        df.filter(F.col(column) > 0)
        .groupBy(*keys, F.floor(F.ln(column) / bin_width).alias("_bin"))
        .agg(F.count("*").alias("_count"), F.min(column).alias(column))
        .withColumns(
            {
                "_reached": cumulative_count,
                "_half": F.sum("_count").over(group_window) / 2,
            }
        )
        .filter("_reached >= _half AND _reached - _count < _half")
        .select(*keys, column, F.expr("bigint(2 * _half) AS value_count"))
    )
