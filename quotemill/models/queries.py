"""Queries that train a model on `data_dir`, save it to a warehouse fork and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import TRAINING_CUTOFF
from quotemill.marts.views import prices
from quotemill.models import bad_ticks, clusters, forecasts, garch
from quotemill.models.linear import backtest
from quotemill.schemas import DIM_SYMBOL, FACT_INTRADAY, STG_INTRADAY
from quotemill.storage.warehouse import Warehouse


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and realised 20-day forward volatility for each day after `cutoff`.

    Backtests a linear model trained only on outcomes known by `cutoff`. Its error is saved
    alongside that of a naive forecast that repeats `past_vol`.
    """
    source = Warehouse(spark, data_dir)
    scored = backtest(source.fork(), forecasts.VOLATILITY, prices(source), cutoff)
    return scored.select(
        "symbol", "trade_date", "past_vol", "future_vol", "predicted_vol"
    )


def return_direction_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability of a higher next close, and the outcome, for each day after `cutoff`.

    Backtests a model trained only on outcomes known by `cutoff`. Its Brier score and ROC AUC are
    saved with it.
    """
    source = Warehouse(spark, data_dir)
    scored = backtest(source.fork(), forecasts.DIRECTION, prices(source), cutoff)
    return scored.select("symbol", "trade_date", "went_up", "p_up")


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual next-day volume for each day after `cutoff`.

    Backtests a log-linear model trained only on outcomes known by `cutoff`. Its error is saved
    alongside that of a naive forecast that repeats the current volume.
    """
    source = Warehouse(spark, data_dir)
    scored = backtest(source.fork(), forecasts.VOLUME, prices(source), cutoff)
    return scored.select(
        "symbol", "trade_date", "volume", "next_volume", "predicted_volume"
    )


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four risk and liquidity clusters.

    Symbols with at least 20 returns are clustered by k-means on the standardised logarithms of
    their volatility and mean volume. Cluster 0 has the lowest volatility.
    """
    source = Warehouse(spark, data_dir)
    return clusters.cluster_symbols(source.fork(), prices(source))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's volatility persistence and next-day volatility.

    Fits GARCH(1,1) by maximum likelihood to every symbol with at least 250 returns. `alpha` is the
    coefficient on the last squared return and `beta` the coefficient on the last variance.
    """
    source = Warehouse(spark, data_dir)
    return garch.fit_garch(source.fork(), prices(source))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged bars that are likely vendor errors, using baselines fitted on stored bars.

    `reason` is the first matching rule: an impossible value, a price spike within the bar, a level
    jump relative to nearby bars, or a volume spike relative to the symbol's baseline.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY, FACT_INTRADAY, DIM_SYMBOL)
    bad_ticks.fit_minute_profiles(warehouse)
    return bad_ticks.flag_bad_ticks(warehouse, warehouse.read(STG_INTRADAY))
