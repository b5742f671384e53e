"""OHLCV bar aggregations. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time

CANDLE_MINUTES = 5


def build_ohlcv_aggregates(
    time_col: Column | str, suffix: str = "", bar: Column | None = None
) -> list[Column]:
    """Build aggregate expressions that roll up bars with distinct timestamps into one bar.

    The open comes from the earliest bar and the close from the latest, even if null. Values are
    read from the `bar` struct if given, otherwise from top-level columns.
    """
    get_field = F.col if bar is None else bar.getField
    aggregates = {
        "open": F.min_by(get_field("open"), time_col),
        "high": F.max(get_field("high")),
        "low": F.min(get_field("low")),
        "close": F.max_by(get_field("close"), time_col),
        "volume": F.sum(get_field("volume")),
    }
    return [aggregate.alias(name + suffix) for name, aggregate in aggregates.items()]


def candles(
    bars: DataFrame, symbol_col: str, minutes: int = CANDLE_MINUTES
) -> DataFrame:
    """Resample bars into one candle per symbol and non-empty, clock-aligned interval.

    Column names are suffixed with the interval length, as in `ts_5m` and `open_5m`.
    """
    suffix = f"_{minutes}m"
    return bars.groupBy(
        symbol_col, floor_time("ts_utc", minutes).alias(f"ts{suffix}")
    ).agg(*build_ohlcv_aggregates("ts_utc", suffix), F.count("*").alias("bar_count"))


def merge_duplicate_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bars with the same key, taking max open, high and close, min low and total volume."""
    return bars.groupBy(*keys).agg(
        F.max("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.sum("volume").alias("volume"),
    )
