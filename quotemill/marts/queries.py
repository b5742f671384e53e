"""Mart queries over the tables in `data_dir`. Refreshes write to a fork of those tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import defaults
from quotemill.marts import catalog
from quotemill.marts.candles import refresh_candles
from quotemill.marts.returns import refresh_returns
from quotemill.schemas import (
    CANDLES_MART,
    DIMENSIONS,
    FACT_INTRADAY,
    FACT_PRICE,
    RETURNS_MART,
)
from quotemill.storage.warehouse import Warehouse


def returns_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the returns mart from all stored prices and return it.

    Each row has simple and log returns, 20- and 50-row moving averages, and annualized volatility
    over the last 20 returns. All metrics use `close` and are null where undefined.
    """
    warehouse = Warehouse(spark, data_dir).fork(FACT_PRICE, *DIMENSIONS)
    refresh_returns(warehouse)
    return warehouse.read(RETURNS_MART)


def candles_mart_refresh(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Rebuild the candle mart from all stored bars, with trade dates in `zone`, and return it.

    There is one row per symbol and non-empty five-minute interval, with the first open, last close,
    highest high, lowest low and total volume. Dates missing from the date dimension are excluded.
    """
    warehouse = Warehouse(spark, data_dir).fork(FACT_INTRADAY, *DIMENSIONS)
    refresh_candles(warehouse, zone, whole=True)
    return warehouse.read(CANDLES_MART)


def price_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_price_daily`: daily prices with symbol, name and date.

    There is one row per stored price that matches both dimensions. Values are not validated.
    """
    return catalog.register_mart(Warehouse(spark, data_dir), catalog.PRICE_VIEW)


def dividend_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_dividend_daily`: dividends with symbol, name and ex-date.

    There is one row per stored dividend that matches both dimensions. Amounts are not rounded.
    """
    return catalog.register_mart(Warehouse(spark, data_dir), catalog.DIVIDEND_VIEW)


def intraday_last_30m_view(
    spark: SparkSession, data_dir: str, clock: datetime | None = defaults.LIVE_CLOCK
) -> DataFrame:
    """The last 30 minutes of bars by symbol and time, also in SQL as `vw_intraday_last_30m`.

    The window includes its start and has no end, so bars dated after `clock` show too. With None,
    it follows the wall clock.
    """
    return catalog.register_mart(
        Warehouse(spark, data_dir), catalog.TRAILING_VIEW, clock
    )
