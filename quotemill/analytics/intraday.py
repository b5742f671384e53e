"""Analytics over one-minute bars. All dates and intervals are in UTC.

The number of bars per symbol is unbounded, so bars are either aggregated into intervals before
windowing or scanned in chunks. Results are keyed by `symbol_id` so the symbol can be joined last.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, floor_time, shift_time
from quotemill.functions.numbers import (
    ANNUALIZATION_FACTOR,
    percent_change,
    price_ratio,
)
from quotemill.operators.asof import asof_join
from quotemill.operators.bars import CANDLE_MINUTES, build_ohlcv_aggregates
from quotemill.operators.scan import chunk_by, prefix_scan, sum_before

INTERVAL_MINUTES = (5, 15, 60)
PROFILE_MINUTES = 30


def resample(bars: DataFrame, intervals: Sequence[int] = INTERVAL_MINUTES) -> DataFrame:
    """Resample bars into candles for each of `intervals` (minutes), pre-aggregating at their GCD."""
    buckets = [
        F.struct(
            F.lit(minutes).alias("interval_minutes"),
            floor_time("ts", minutes).alias("ts_start"),
        )
        for minutes in intervals
    ]
    return (
        bars.groupBy(
            "symbol_id", floor_time("ts_utc", math.gcd(*intervals)).alias("ts")
        )
        .agg(*build_ohlcv_aggregates("ts_utc"), F.count("*").alias("bar_count"))
        .select("*", F.inline(F.array(*buckets)))
        .groupBy("symbol_id", "interval_minutes", "ts_start")
        .agg(*build_ohlcv_aggregates("ts"), F.sum("bar_count").alias("bar_count"))
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Build a gap-filled five-minute series from each symbol's first to last bar of each day.

    Empty intervals get zero bar count and volume, and the close is forward-filled within the day.
    """
    candles = bars.groupBy(
        "symbol_id", floor_time("ts_utc", CANDLE_MINUTES).alias("ts")
    ).agg(
        F.count("*").alias("bar_count"),
        F.sum(F.zeroifnull("volume")).alias("volume"),
        F.max_by("close", F.when(F.isnotnull("close"), F.col("ts_utc"))).alias("close"),
    )
    seconds_to_next = F.unix_seconds(
        F.lead("ts").over(_intraday_window())
    ) - F.unix_seconds("ts")
    missing_intervals = F.zeroifnull(
        (seconds_to_next / (60 * CANDLE_MINUTES)).cast("int") - 1
    )
    last_close = F.last("close", ignorenulls=True).over(_intraday_window())
    step = F.col("step")
    return (
        candles.withColumn("trade_date", date_of("ts"))
        .withColumns({"quiet_intervals": missing_intervals, "last_close": last_close})
        .withColumn("step", F.explode(F.sequence(F.lit(0), "quiet_intervals")))
        .select(
            "symbol_id",
            shift_time("ts", step * CANDLE_MINUTES).alias("ts_5m"),
            F.when(step == 0, F.col("bar_count")).otherwise(0).alias("bar_count"),
            F.when(step == 0, F.col("volume")).otherwise(0).alias("volume_5m"),
            "last_close",
        )
    )


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute intraday cumulative volume and VWAP over bars with positive prices and volume."""
    typical_price = F.expr("(double(high) + double(low) + double(close)) / 3")
    valid_bars = bars.filter(
        "high > 0 AND low > 0 AND close > 0 AND volume > 0"
    ).withColumns(
        {"day": date_of("ts_utc"), "turnover": typical_price * F.col("volume")}
    )
    prefix_sums = prefix_scan(
        chunk_by(valid_bars, floor_time("ts_utc", 15)),
        keys=["symbol_id", "day"],
        order=["ts_utc"],
        earlier_volume=sum_before(F.col("volume")),
        earlier_turnover=sum_before(F.col("turnover")),
    )
    return prefix_sums.selectExpr(
        "symbol_id",
        "ts_utc",
        "close",
        "earlier_volume + volume AS cum_volume",
        "(earlier_turnover + turnover) / (earlier_volume + volume) AS vwap",
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute annualised volatility per symbol and day from five-minute log returns."""
    gross_return = price_ratio(F.col("close"), F.lag("close").over(_intraday_window()))
    return (
        bars.filter("close > 0")
        .groupBy("symbol_id", floor_time("ts_utc", CANDLE_MINUTES).alias("ts"))
        .agg(F.max_by("close", "ts_utc").alias("close"))
        .withColumn("trade_date", date_of("ts"))
        .withColumn("log_return", F.ln(gross_return))
        .filter("log_return IS NOT NULL")
        .groupBy("symbol_id", "trade_date")
        .agg(
            F.count("*").alias("return_count"),
            (ANNUALIZATION_FACTOR * F.sqrt(F.sum(F.col("log_return") ** 2))).alias(
                "realized_vol_annualized"
            ),
        )
    )


def compute_volume_profile(
    bars: DataFrame, bucket_minutes: int = PROFILE_MINUTES
) -> DataFrame:
    """Compute the distribution of each symbol's positive volume across time-of-day buckets."""
    minute_of_day = F.pmod(F.unix_seconds("ts") / 60, F.lit(1440)).cast("int")
    total_volume = F.sum("volume").over(Window.partitionBy("symbol_id"))
    return (
        bars.filter("volume > 0")
        .groupBy("symbol_id", floor_time("ts_utc", bucket_minutes).alias("ts"))
        .agg(F.sum("volume").alias("volume"))
        .repartition("symbol_id")
        .groupBy("symbol_id", minute_of_day.alias("start_minute"))
        .agg(F.count("*").alias("day_count"), F.sum("volume").alias("volume"))
        .withColumn("volume_share", F.col("volume") / total_volume)
    )


def get_positive_daily_closes(prices: DataFrame, symbol_col: str) -> DataFrame:
    """Select reference closes for later bars as `symbol_col`, `prev_date` and `prev_close`."""
    closes = prices.filter("close > 0")
    return closes.selectExpr(
        symbol_col, "trade_date AS prev_date", "close AS prev_close"
    )


def compute_change_from_previous_close(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each bar's percent change from its symbol's latest daily close before that date."""
    dated_bars = bars.withColumn("bar_date", date_of("ts_utc"))
    closes = get_positive_daily_closes(prices, "symbol_id")
    joined = asof_join(dated_bars, closes, "symbol_id", "bar_date", "prev_date")
    change_pct = percent_change(F.col("close"), F.col("prev_close")).alias("change_pct")
    return joined.select(
        "symbol_id", "ts_utc", "close", "prev_date", "prev_close", change_pct
    )


def _intraday_window() -> WindowSpec:
    """Return a window over a symbol's intervals on one `trade_date` (at most 288 rows)."""
    return Window.partitionBy("symbol_id", "trade_date").orderBy("ts")
