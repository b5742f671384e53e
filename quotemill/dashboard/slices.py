"""Dashboard pages that read a filtered subset of a materialized mart."""

from datetime import date

from pyspark.sql import DataFrame

from quotemill.dashboard.pickers import LOOKBACK_DAYS
from quotemill.functions.symbols import matches_symbols
from quotemill.marts.candles import candles_on
from quotemill.marts.catalog import read_mart
from quotemill.schemas import CANDLE_VALUES, RETURNS_MART
from quotemill.storage.warehouse import Warehouse

RETURNS_PAGE_SQL = """
    WITH chosen AS (
        SELECT *, max(trade_date) OVER (PARTITION BY symbol_id) AS last_date
        FROM {mart}
        WHERE :date_to IS NULL OR trade_date <= :date_to
    )
    SELECT symbol, trade_date, close, adj_close, daily_return, log_return,
           sma_20, sma_50, vol_20d_annualized,
           100 * daily_return AS daily_return_pct, 100 * vol_20d_annualized AS vol_20d_pct
    FROM chosen
    WHERE trade_date >= coalesce(:date_from, date_sub(last_date, :look_back_days))
"""


def get_returns_page(
    warehouse: Warehouse,
    symbol: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Read returns with percent columns for one or all symbols (default: last 180 days of each).

    The mart covers all history, so metrics at the start of the range account for earlier days.
    """
    mart = read_mart(warehouse, RETURNS_MART.name)
    return get_returns_between(mart.filter(matches_symbols(symbol)), date_from, date_to)


def get_returns_between(
    mart: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Filter rows of the returns mart to a date range and add percent columns."""
    parameters = {
        "date_from": date_from,
        "date_to": date_to,
        "look_back_days": lookback_days,
    }
    return mart.sparkSession.sql(RETURNS_PAGE_SQL, args=parameters, mart=mart)


def get_candle_page(
    warehouse: Warehouse, trade_date: date, symbol: str | None = None
) -> DataFrame:
    """Return a trade date's candles for one or all symbols, sorted by symbol and time."""
    candles = candles_on(warehouse, trade_date).filter(matches_symbols(symbol))
    return candles.select("symbol", "ts_5m", *CANDLE_VALUES).orderBy("symbol", "ts_5m")
