"""Time series calculations over each symbol's daily prices.

A symbol has at most one price per calendar day, which limits each window partition to a few
thousand rows regardless of warehouse size. These windows therefore need no chunking, and they all
share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import price_ratio


def by_symbol() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol_id").orderBy("trade_date")


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's rows up to and including the current row."""
    return by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filter_positive_closes(prices_df: DataFrame) -> DataFrame:
    """Filter to positive closes and add `growth` and returns relative to the previous one."""
    return (
        prices_df.filter("close > 0")
        .withColumn("prev_close", F.lag("close").over(by_symbol()))
        .withColumn("growth", price_ratio(F.col("close"), F.col("prev_close")))
        .withColumns(
            {"daily_return": F.col("growth") - 1, "log_return": F.ln("growth")}
        )
    )


def with_returns(prices_df: DataFrame) -> DataFrame:
    """Compute returns for positive closes, dropping each symbol's first, which has no return."""
    return filter_positive_closes(prices_df).filter("prev_close IS NOT NULL")


def with_moving_totals(
    df: DataFrame, column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Add `sum_<n>` and `count_<n>` of a decimal column over each symbol's last n rows.

    A sliding frame re-aggregates all n rows for every row. Subtracting two cumulative totals takes
    constant time per row instead, and is exact for decimals.
    """
    aggregates = {"sum": F.sum(F.zeroifnull(column)), "count": F.count(column)}
    cumulative_cols = {
        f"_{name}": agg.over(cumulative_window()) for name, agg in aggregates.items()
    }
    moving_cols = {
        f"{name}_{size}": F.col(f"_{name}")
        - F.lag(f"_{name}", size, 0).over(by_symbol())
        for name in aggregates
        for size in window_sizes
    }
    return (
        df.withColumns(cumulative_cols).withColumns(moving_cols).drop(*cumulative_cols)
    )


def moving_mean(window_size: int) -> Column:
    """Return the moving average from `with_moving_totals` columns, or null if it has no values."""
    return F.try_divide(
        F.col(f"sum_{window_size}").cast("double"), F.col(f"count_{window_size}")
    )


def with_rolling_extremes(df: DataFrame, column: str, days: int) -> DataFrame:
    """Add a column's rolling max and min per symbol as `earlier_high` and `earlier_low`.

    The window covers preceding rows less than `days` days before the current row. A sliding frame
    would rescan it for every row. Instead, dates are bucketed into blocks of `days`, so each window
    is a suffix of one block plus a prefix of the next (van Herk, 1992). Each row is copied into the
    next block, where a running max or min from each end covers both parts.
    """
    is_copy, value = F.col("_is_echo"), F.col(column)
    day = F.unix_date("trade_date") + F.when(is_copy, days).otherwise(0)
    block_window = Window.partitionBy("symbol_id", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = block_window.orderBy("_day")
    suffix = block_window.orderBy(F.desc("_day"), is_copy)
    original = F.when(~is_copy, value)
    copied = F.when(is_copy, value)
    return (
        df.repartition("symbol_id")
        .withColumn("_is_echo", F.explode(F.lit([False, True])))
        .withColumns({"_day": day, "_block": F.floor(day / days)})
        .withColumns(
            {
                "earlier_high": F.greatest(
                    F.max(original).over(prefix), F.max(copied).over(suffix)
                ),
                "earlier_low": F.least(
                    F.min(original).over(prefix), F.min(copied).over(suffix)
                ),
            }
        )
        .filter(~is_copy)
        .drop("_is_echo", "_day", "_block")
    )


def collect_series(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with `trade_date` and `columns` as arrays sorted by date."""
    sorted_records = F.sort_array(F.collect_list(F.struct("trade_date", *columns)))
    return (
        df.groupBy("symbol_id", "symbol")
        .agg(sorted_records.alias("days"))
        .select(
            "symbol_id",
            "symbol",
            *[f"days.{name}" for name in ("trade_date", *columns)],
        )
    )
