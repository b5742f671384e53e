"""Per-symbol trend analytics: period bars, rolling ranges, moving averages and oscillators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import price_ratio
from quotemill.marts.returns import LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from quotemill.operators import series
from quotemill.operators.bars import build_ohlcv_aggregates
from quotemill.operators.series import by_symbol, cumulative_window
from quotemill.operators.smoothing import Average, with_exponential_averages

PERIODS = ("week", "month")
RANGE_DAYS = 364


def build_period_bars(prices: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLCV bars per symbol, dated by the period's first calendar day."""
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            F.trunc("trade_date", name).alias("period_start"),
        )
        for name in PERIODS
    ]
    return (
        prices.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "period", "period_start")
        .agg(*build_ohlcv_aggregates("trade_date"), F.count("*").alias("day_count"))
    )


def compute_rolling_range(
    prices: DataFrame, window_days: int = RANGE_DAYS
) -> DataFrame:
    """Compute the trailing `window_days` range of positive closes and flag new highs and lows."""
    closes = prices.filter("close > 0").select(
        "symbol_id", "symbol", "trade_date", "close"
    )
    return series.with_rolling_extremes(closes, "close", window_days).selectExpr(
        "symbol",
        "trade_date",
        "close",
        "greatest(close, earlier_high) AS high_52w",
        "least(close, earlier_low) AS low_52w",
        "(close > earlier_high) IS TRUE AS is_new_high",
        "(close < earlier_low) IS TRUE AS is_new_low",
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    trade_date = F.col("trade_date")
    close = F.col("close")
    trough = F.col("worst")
    drawdown = F.struct(
        (price_ratio(close, F.col("peak")) - 1).alias("depth"), trade_date, "peak"
    )
    has_drawdown = trough.depth < 0
    is_recovered = (trade_date > trough.trade_date) & (close >= trough.peak)
    return (
        prices.filter("close > 0")
        .withColumn("peak", F.max(close).over(cumulative_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("symbol_id")))
        .groupBy("symbol_id", "symbol")
        .agg(
            F.min(trough.depth).alias("max_drawdown"),
            F.min(F.when(has_drawdown & (close == trough.peak), trade_date)).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, trough.trade_date)).alias("trough_date"),
            F.min(F.when(has_drawdown & is_recovered, trade_date)).alias(
                "recovery_date"
            ),
        )
        .drop("symbol_id")
    )


def find_sma_crossovers(
    prices: DataFrame,
    short_days: int = SHORT_WINDOW_DAYS,
    long_days: int = LONG_WINDOW_DAYS,
) -> DataFrame:
    """Find dates on which the short SMA crosses the long SMA, after a `long_days` warm-up."""
    is_above = F.col("is_above")
    return (
        series.with_moving_totals(prices, "close", [short_days, long_days])
        .withColumn("is_above", _is_short_sma_above_long(short_days, long_days))
        .withColumns(
            {
                "was_above": F.lag(is_above).over(by_symbol()),
                "day_no": _trading_day_number(),
            }
        )
        .filter((F.col("day_no") > long_days) & (is_above != F.col("was_above")))
        .select(
            "symbol",
            "trade_date",
            F.when(is_above, "up").otherwise("down").alias("direction"),
            "close",
            *[
                series.moving_mean(days).alias(f"sma_{days}")
                for days in (short_days, long_days)
            ],
        )
    )


def backtest_sma_strategy(
    prices: DataFrame,
    short_days: int = SHORT_WINDOW_DAYS,
    long_days: int = LONG_WINDOW_DAYS,
) -> DataFrame:
    """Backtest holding a symbol only when the previous day's short SMA exceeded its long SMA."""
    is_held = F.col("is_held")
    signal = F.lag(_is_short_sma_above_long(short_days, long_days)).over(by_symbol())
    return (
        series.with_moving_totals(
            series.filter_positive_closes(prices), "close", [short_days, long_days]
        )
        .withColumns({"is_held": signal, "day_no": _trading_day_number()})
        .filter(F.col("day_no") > long_days)
        .withColumn("was_held", F.lag(is_held, default=False).over(by_symbol()))
        .groupBy("symbol_id", "symbol")
        .agg(
            F.count("*").alias("test_days"),
            F.count_if(is_held).alias("held_days"),
            F.count_if(is_held & ~F.col("was_held")).alias("entries"),
            F.product(F.when(is_held, F.col("growth")).otherwise(1.0)).alias(
                "rule_growth"
            ),
            F.product("growth").alias("hold_growth"),
        )
        .drop("symbol_id")
    )


def compute_macd(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of positive closes, the MACD and its signal line.

    The EMA is linear, so the signal line is computed by smoothing both EMAs again before
    subtracting. This way each symbol's series is transferred out of the JVM only once.
    """
    closes = prices.filter("close > 0").selectExpr(
        "symbol_id", "symbol", "trade_date", "close", "double(close) AS level"
    )
    smoothed = with_exponential_averages(
        closes,
        fast=Average.spanning("level", fast_span),
        slow=Average.spanning("level", slow_span),
        fast_signal=Average.spanning("fast", signal_span),
        slow_signal=Average.spanning("slow", signal_span),
    )
    return smoothed.selectExpr(
        "symbol",
        "trade_date",
        "close",
        f"fast AS ema_{fast_span}",
        f"slow AS ema_{slow_span}",
        "fast - slow AS macd",
        "fast_signal - slow_signal AS macd_signal",
    )


def compute_rsi(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed gains plus losses."""
    change = F.col("change")
    gain_loss_cols = {
        "gain": F.greatest(F.lit(0.0), change),
        "loss": F.greatest(F.lit(0.0), -change),
    }
    seeded_cols = {
        name: F.when(
            _trading_day_number() == period, F.avg(col).over(cumulative_window())
        ).otherwise(col)
        for name, col in gain_loss_cols.items()
    }
    seeded_changes = (
        series.with_returns(prices)
        .withColumn("change", F.expr("double(close - prev_close)"))
        .withColumns({**seeded_cols, "day_no": _trading_day_number()})
        .filter(F.col("day_no") >= period)
        .select("symbol_id", "symbol", "trade_date", *gain_loss_cols)
    )
    averages = {f"avg_{name}": Average(name, 1 / period) for name in gain_loss_cols}
    rsi_expr = f"100 * try_divide(avg_gain, avg_gain + avg_loss) AS rsi_{period}"
    return with_exponential_averages(seeded_changes, **averages).selectExpr(
        "symbol", "trade_date", *averages, rsi_expr
    )


def _trading_day_number() -> Column:
    return F.row_number().over(by_symbol())


def _is_short_sma_above_long(short_days: int, long_days: int) -> Column:
    """Compare the SMAs by cross-multiplying, so division rounding cannot break an exact tie."""
    return F.expr(
        f"sum_{short_days} * count_{long_days} > sum_{long_days} * count_{short_days}"
    )
