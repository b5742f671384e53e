"""Analytics that combine prices and dividends.

Payments are unioned with each symbol's prices and accumulated as an exact decimal running sum. This
avoids a date range join and needs only one shuffle, like any other window over the prices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import price_ratio
from quotemill.operators.series import (
    by_symbol,
    filter_positive_closes,
    cumulative_window,
)

YIELD_WINDOW_DAYS = 365
ADJUSTMENT_TOLERANCE = 0.01
EVENT_WINDOW_DAYS = 5


def compute_total_return(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute each symbol's total return (dividends reinvested) and price indexes, base 100."""
    close = F.col("close")
    reinvestment_factor = F.product(1 + F.col("paid") / close).over(cumulative_window())
    price_index = 100 * price_ratio(close, F.first(close).over(cumulative_window()))
    return _with_period_dividends(
        prices.filter("close > 0"), dividends.filter("dividend > 0")
    ).select(
        "symbol",
        "trade_date",
        close,
        "paid",
        (price_index * reinvestment_factor).alias("total_return_index"),
        price_index.alias("price_index"),
    )


def compute_trailing_yield(
    prices: DataFrame, dividends: DataFrame, window_days: int = YIELD_WINDOW_DAYS
) -> DataFrame:
    """Compute total dividends and yield over the `window_days` ending on each trade date."""
    window_entries = _build_payment_events(dividends, F.col("ex_date"), 1)
    window_exits = _build_payment_events(
        dividends, F.date_add("ex_date", window_days), -1
    )
    trailing_dividends = F.col("total_paid").cast("double")
    return _with_cumulative_payments(prices, window_entries.union(window_exits)).select(
        "symbol",
        "trade_date",
        "close",
        F.col("total_count").alias("payment_count"),
        trailing_dividends.alias(f"paid_{window_days}d"),
        F.when(F.col("close") > 0, trailing_dividends / F.col("close")).alias(
            "dividend_yield"
        ),
    )


def find_unexplained_adjustments(
    prices: DataFrame, dividends: DataFrame, tolerance: float = ADJUSTMENT_TOLERANCE
) -> DataFrame:
    """Find dates on which the vendor's adjustment factor changes by more than dividends explain."""
    return (
        _with_implied_ratio(prices, dividends)
        .filter(~F.col("implied_ratio").between(1 - tolerance, 1 + tolerance))
        .select("symbol", "trade_date", "prev_date", "close", "paid", "implied_ratio")
    )


def ex_dividend_study(
    prices: DataFrame, dividends: DataFrame, window_days: int = EVENT_WINDOW_DAYS
) -> DataFrame:
    """Compute mean raw and market-excess returns by trading-day offset from the ex-date."""
    events = dividends.select("symbol_id", "date_sk", F.lit(True).alias("is_event"))
    event_offsets = [
        F.when(F.lag("is_event", offset).over(by_symbol()), offset)
        for offset in range(-window_days, window_days + 1)
    ]
    # Also emit every return with a null offset, to compute the daily market mean in the same pass.
    all_offsets = F.concat(
        F.array(F.lit(None)), F.array_compact(F.array(*event_offsets))
    )
    market_mean = F.max(F.when(F.isnull("day_offset"), F.col("total") / F.col("count")))
    return (
        filter_positive_closes(prices.join(events, ["symbol_id", "date_sk"], "left"))
        .withColumn("roles", all_offsets)
        .filter("daily_return IS NOT NULL")
        .withColumn("day_offset", F.explode("roles"))
        .groupBy("trade_date", "day_offset")
        .agg(F.count("*").alias("count"), F.sum("daily_return").alias("total"))
        .withColumn("market_mean", market_mean.over(Window.partitionBy("trade_date")))
        .filter("day_offset IS NOT NULL")
        .groupBy("day_offset")
        .agg(
            F.sum("count").alias("event_count"),
            F.expr("sum(total) / sum(count)").alias("mean_return"),
            F.expr("sum(total - count * market_mean) / sum(count)").alias(
                "mean_excess_return"
            ),
        )
    )


def with_cumulative_dividends(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add `total_paid`, the cumulative dividends per share up to and including each trade date."""
    return _with_cumulative_payments(
        prices, _build_payment_events(dividends, F.col("ex_date"), 1)
    )


def _with_implied_ratio(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add `implied_ratio`, the adjustment factor's change since `prev_date`, net of dividends."""
    adj_factor = price_ratio(F.col("adj_close"), F.col("close"))
    dividend_factor = 1 - F.col("paid") / F.lag("close").over(by_symbol())
    return _with_period_dividends(
        prices.filter("close > 0 AND adj_close > 0"), dividends
    ).withColumns(
        {
            "prev_date": F.lag("trade_date").over(by_symbol()),
            "implied_ratio": adj_factor
            / F.lag(adj_factor).over(by_symbol())
            * dividend_factor,
        }
    )


def _build_payment_events(
    dividends: DataFrame, event_date: Column, sign: int
) -> DataFrame:
    amount = F.col("dividend") if sign > 0 else -F.col("dividend")
    return dividends.select(
        "symbol_id",
        event_date.alias("trade_date"),
        amount.alias("amount"),
        F.lit(sign).alias("sign"),
    )


def _with_cumulative_payments(prices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the running `total_paid` and `total_count` of payments through each trade date."""
    running_totals = {
        "total_paid": F.zeroifnull(F.sum("amount").over(by_symbol())),
        "total_count": F.zeroifnull(F.sum("sign").over(by_symbol())),
    }
    timeline = prices.unionByName(payments, allowMissingColumns=True)
    return timeline.withColumns(running_totals).filter("sign IS NULL")


def _with_period_dividends(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add `paid`, the dividends since the previous price row (0 for a symbol's first row)."""
    period_dividends = F.col("total_paid") - F.lag("total_paid").over(by_symbol())
    return with_cumulative_dividends(prices, dividends).withColumn(
        "paid", F.zeroifnull(period_dividends.cast("double"))
    )
