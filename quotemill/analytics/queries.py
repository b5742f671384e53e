"""Market analytics queries over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import dividends, factor, intraday, market, splits, trend
from quotemill.marts.views import prices, with_symbol
from quotemill.schemas import (
    CORPORATE_ACTIONS,
    DIM_SYMBOL,
    FACT_DIVIDEND,
    FACT_INTRADAY,
)
from quotemill.storage.warehouse import Warehouse


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily prices into weekly and monthly OHLCV bars.

    Weeks start on Monday, and each bar is dated by its period's first calendar day. A bar has the
    first open, highest high, lowest low, last close and total volume.
    """
    return trend.build_period_bars(prices(Warehouse(spark, data_dir)))


def range_52_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 52-week closing range and flag new highs and lows.

    Returns one row per positive close, using the 364-day window ending on that date. A new high or
    low must be strictly outside the range of earlier closes in the window, and needs at least one.
    """
    return trend.compute_rolling_range(prices(Warehouse(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date.

    Drawdown is a negative fraction of the peak, computed over positive closes. Recovery is the first
    later close at or above that peak. All dates are null if the symbol has no drawdown.
    """
    return trend.max_drawdown(prices(Warehouse(spark, data_dir)))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 20-day SMA crosses its 50-day SMA.

    Crossovers are reported from a symbol's 51st price onward. Averages are compared exactly, so
    rounding cannot cause false crossovers.
    """
    return trend.find_sma_crossovers(prices(Warehouse(spark, data_dir)))


def sma_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding a symbol while its 20-day SMA exceeds its 50-day SMA against buy-and-hold.

    Each day uses the previous day's signal, starting at the 51st positive close. Growth is a
    multiplicative factor and excludes costs and dividends.
    """
    return trend.backtest_sma_strategy(prices(Warehouse(spark, data_dir)))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close, the MACD and its signal line.

    Returns one row per positive close. The EMAs are seeded with a symbol's first close, and the
    signal line is the 9-day EMA of their difference.
    """
    return trend.compute_macd(prices(Warehouse(spark, data_dir)))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 14-day relative strength index (RSI) with Wilder's smoothing.

    The RSI starts at the 15th positive close, seeded with the simple mean gain and loss up to that
    point. It ranges from 0 to 100 and is null until the price first changes.
    """
    return trend.compute_rsi(prices(Warehouse(spark, data_dir)))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return index (dividends reinvested) and price index.

    Returns one row per positive close, and both indexes start at 100. A dividend on a date with no
    positive close is reinvested at the next one. Prices are not split-adjusted.
    """
    warehouse = Warehouse(spark, data_dir)
    return dividends.compute_total_return(
        prices(warehouse), warehouse.read(FACT_DIVIDEND)
    )


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month dividends and yield for every daily close.

    Dividends are summed over the 365 days ending on the trade date. The yield is a fraction, and is
    null unless the close is positive.
    """
    warehouse = Warehouse(spark, data_dir)
    return dividends.compute_trailing_yield(
        prices(warehouse), warehouse.read(FACT_DIVIDEND)
    )


def unexplained_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjustment factor jumps that dividends don't explain, indicating splits or bad data.

    The factor is `adj_close / close`. `implied_ratio` is its change net of dividends, about 2 for a
    2-for-1 split. Rows are returned when that ratio differs from 1 by more than 1%.
    """
    warehouse = Warehouse(spark, data_dir)
    return dividends.find_unexplained_adjustments(
        prices(warehouse), warehouse.read(FACT_DIVIDEND)
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes and volumes for splits inferred from the adjustment factor.

    Returns one row per positive close. `split_ratio` is 1 except on split dates. Exchange notices
    confirm splits that are ambiguous from prices alone.
    """
    return splits.adjust_for_splits(*_read_split_inputs(Warehouse(spark, data_dir)))


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile splits inferred from prices with those announced by exchanges.

    Only dates within a symbol's price history are included, using the latest notice for each. A
    'not_in_prices' or 'not_noticed' status should be raised with the vendor or the exchange.
    """
    return splits.reconcile_splits(*_read_split_inputs(Warehouse(spark, data_dir)))


def ex_dividend_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study over the five trading days before and after each ex-dividend date.

    Returns one row per offset from the ex-date, with the mean return across all dividends and the
    mean excess return over the same day's average of all symbols.
    """
    warehouse = Warehouse(spark, data_dir)
    return dividends.ex_dividend_study(prices(warehouse), warehouse.read(FACT_DIVIDEND))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day.

    Returns are computed between positive closes. `place` 1 is the largest move, and ties are broken
    by ascending symbol id.
    """
    return market.top_movers(prices(Warehouse(spark, data_dir)))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and an equal-weighted index.

    The index has base 100 and compounds the daily mean return, outliers included. The
    advance-decline line is the running sum of advancers minus decliners.
    """
    return market.compute_market_breadth(prices(Warehouse(spark, data_dir)))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the equal-weighted market.

    Beta and alpha are the slope and intercept from regressing its daily log returns on the mean of
    all symbols. At least 60 returns are required, and results are not annualised.
    """
    warehouse = Warehouse(spark, data_dir)
    return with_symbol(
        market.compute_betas(prices(warehouse)), warehouse.read(DIM_SYMBOL)
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for quintiles of symbols ranked by trailing six-month return.

    Returns one row per month and quintile, where 1 has the lowest momentum. A symbol is included if
    it has a close in that month, the previous month, and the month six months before that.
    """
    return market.momentum_quintiles(prices(Warehouse(spark, data_dir)))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of daily returns per month, including the lower tail for value at risk.

    Returns are pooled across all symbols. The count is exact, and the quantiles come from a sketch
    with a rank error of at most 0.01%.
    """
    return market.compute_return_quantiles(prices(Warehouse(spark, data_dir)))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns.

    The factor is the first principal component of standardised log returns, over symbols with at
    least 250 returns. `explained_share` is its explained variance ratio.
    """
    return factor.compute_factor_loadings(prices(Warehouse(spark, data_dir)))


def candles_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stored bars into 5-, 15- and 60-minute candles.

    Returns one row per symbol, interval length and non-empty UTC interval. Unlike the mart, this
    includes dates that are not yet in the date dimension.
    """
    read = Warehouse(spark, data_dir).read
    return with_symbol(intraday.resample(read(FACT_INTRADAY)), read(DIM_SYMBOL))


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled five-minute series per symbol and day, forward-filling the close.

    The series runs from the first to the last bar of each UTC date. Empty intervals have zero bar
    count and volume, and values are never filled across dates.
    """
    read = Warehouse(spark, data_dir).read
    return with_symbol(intraday.fill_gaps(read(FACT_INTRADAY)), read(DIM_SYMBOL))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running intraday volume-weighted average price (VWAP).

    Returns one row per bar with positive prices and volume. Each bar uses its typical price (the
    mean of high, low and close), and the running totals reset on each UTC date.
    """
    read = Warehouse(spark, data_dir).read
    return with_symbol(intraday.running_vwap(read(FACT_INTRADAY)), read(DIM_SYMBOL))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns.

    This is the annualised square root of the sum of squared log returns between the non-empty
    intervals of a UTC date. Overnight returns are excluded.
    """
    read = Warehouse(spark, data_dir).read
    return with_symbol(
        intraday.compute_realized_volatility(read(FACT_INTRADAY)), read(DIM_SYMBOL)
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution across 30-minute time-of-day buckets.

    Buckets are identified by minutes after midnight UTC and aggregated over all dates. A symbol's
    volume shares sum to 1.
    """
    read = Warehouse(spark, data_dir).read
    return with_symbol(
        intraday.compute_volume_profile(read(FACT_INTRADAY)), read(DIM_SYMBOL)
    )


def bars_vs_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored bar's change from its symbol's previous daily close.

    Uses the latest positive close before the bar's UTC date, with no lookback limit.
    """
    warehouse = Warehouse(spark, data_dir)
    changes = intraday.compute_change_from_previous_close(
        warehouse.read(FACT_INTRADAY), prices(warehouse)
    )
    return with_symbol(changes, warehouse.read(DIM_SYMBOL))


def _read_split_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    notices = warehouse.read(CORPORATE_ACTIONS).join(
        warehouse.read(DIM_SYMBOL), "symbol"
    )
    return prices(warehouse), warehouse.read(FACT_DIVIDEND), notices
