"""Cross-sectional analytics over all symbols.

A date or month contains rows for every symbol, so it is never sorted in a single task. Rows are
aggregated first, and the results (at most one row per calendar day) are windowed or broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import price_ratio
from quotemill.functions.sketches import approximate_quantiles
from quotemill.operators.ranking import top_n_per_group
from quotemill.operators.scan import chunk_evenly, prefix_scan, sum_before
from quotemill.operators.series import with_returns
from quotemill.session import materialize

TOP_MOVERS_COUNT = 10
BETA_MIN_RETURNS = 60
MOMENTUM_MONTHS = 6
QUINTILES = 5


def top_movers(prices: DataFrame, top_n: int = TOP_MOVERS_COUNT) -> DataFrame:
    """Return each day's `top_n` gainers and losers, breaking ties by ascending symbol id."""
    daily_return = F.col("daily_return")
    movers = (
        with_returns(prices)
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    )
    sort_keys = [F.abs(daily_return).desc(), "symbol_id"]
    return top_n_per_group(
        movers, ["trade_date", "side"], sort_keys, top_n, "place"
    ).select("trade_date", "side", "place", "symbol", "close", "daily_return")


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts and an equal-weighted index with base 100."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    daily_breadth = (
        with_returns(prices)
        .groupBy("trade_date")
        .agg(
            F.count_if(close > prev_close).alias("advancers"),
            F.count_if(close < prev_close).alias("decliners"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.avg("daily_return").alias("mean_return"),
        )
    )
    running_window = Window.orderBy("trade_date")
    return daily_breadth.withColumns(
        {
            "index_level": 100
            * F.product(1 + F.col("mean_return")).over(running_window),
            "advance_decline_line": F.sum(F.expr("advancers - decliners")).over(
                running_window
            ),
        }
    )


def compute_betas(prices: DataFrame, min_returns: int = BETA_MIN_RETURNS) -> DataFrame:
    """Regress log returns on the equal-weighted market return for each `symbol_id`."""
    returns = materialize(
        with_returns(prices).select("symbol_id", "trade_date", "log_return")
    )
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("log_return").alias("market")
    )
    covariance = F.covar_pop("log_return", "market")
    beta = F.try_divide(covariance, F.var_pop("market"))
    stddev_product = F.sqrt(F.var_pop("market") * F.var_pop("log_return"))
    return (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol_id")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg("log_return") - beta * F.avg("market")).alias("alpha"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(F.col("return_count") >= min_returns)
    )


def momentum_quintiles(
    prices: DataFrame, lookback_months: int = MOMENTUM_MONTHS
) -> DataFrame:
    """Compute each month's mean return by quintile of return over the prior `lookback_months`."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("symbol_id").orderBy(month_index)
    prev_close, base_close = (
        F.max("close").over(month_window.rangeBetween(-n, -n))
        for n in (1, lookback_months + 1)
    )
    monthly_returns = (
        prices.filter("close > 0")
        .groupBy("symbol_id", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close", "trade_date").alias("close"))
        .select(
            "month_start",
            "symbol_id",
            (price_ratio(prev_close, base_close) - 1).alias("momentum"),
            (price_ratio(F.col("close"), prev_close) - 1).alias("outcome"),
        )
        .dropna()
    )
    sort_keys = ["momentum", "symbol_id"]
    chunks = chunk_evenly(monthly_returns, "month_start", *sort_keys)
    return (
        prefix_scan(chunks, ["month_start"], sort_keys, weaker=sum_before(F.lit(1)))
        .join(F.broadcast(chunks.groupBy("month_start").count()), "month_start")
        .groupBy(
            "month_start",
            F.expr(f"int(1 + {QUINTILES} * weaker div count) AS quintile"),
        )
        .agg(
            F.count("*").alias("symbol_count"),
            F.avg("momentum").alias("mean_momentum"),
            F.avg("outcome").alias("mean_outcome"),
        )
    )


def compute_return_quantiles(prices: DataFrame) -> DataFrame:
    """Compute approximate quantiles (p1 to p99) of daily returns across all symbols, per month."""
    quantiles = approximate_quantiles(F.col("daily_return"), [1, 5, 50, 95, 99])
    return (
        with_returns(prices)
        .groupBy(F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), *quantiles)
    )
