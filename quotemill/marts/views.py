"""Views that inner-join fact tables to their dimensions, dropping orphaned fact rows.

The date dimension has at most one row per calendar day, so it is broadcast. The symbol dimension
grows with the data, so Spark broadcasts it only while it fits under the broadcast threshold.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.clock import in_utc, shift_time
from quotemill.storage.warehouse import Warehouse

TRAILING_MINUTES = 30


def with_symbol(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replace `symbol_id` with `symbol`, placed as the first column."""
    other_cols = [name for name in df.columns if name != "symbol_id"]
    return df.join(symbols.select("symbol_id", "symbol"), "symbol_id").select(
        "symbol", *other_cols
    )


def with_dimensions(fact: DataFrame, symbols: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `symbol`, `name` and `date_value` to the rows of a daily fact table."""
    calendar = F.broadcast(dates.select("date_sk", "date_value"))
    return fact.join(calendar, "date_sk").join(symbols, "symbol_id")


def price_daily(warehouse: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Return daily prices with symbol, name and calendar date. Pass `fact` to use a subset."""
    fact = warehouse.read(schemas.FACT_PRICE) if fact is None else fact
    joined = with_dimensions(fact, *map(warehouse.read, schemas.DIMENSIONS))
    dimension_cols = "symbol_id", "symbol", "name", "date_sk", "date_value"
    return joined.select(*dimension_cols, *schemas.DAILY_VALUES)


def prices(warehouse: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Return daily prices in the analytics input schema, with the date as `trade_date`.

    Each symbol has at most one row per calendar day, which bounds every per-symbol window.
    """
    return (
        price_daily(warehouse, fact)
        .withColumnRenamed("date_value", "trade_date")
        .drop("name")
    )


def dividend_daily(warehouse: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Return dividends with symbol, name and the ex-date from the date dimension."""
    fact = warehouse.read(schemas.FACT_DIVIDEND) if fact is None else fact
    return with_dimensions(fact, *map(warehouse.read, schemas.DIMENSIONS)).selectExpr(
        "symbol_id", "symbol", "name", "date_sk", "date_value AS ex_date", "dividend"
    )


def read_trailing_bars(
    warehouse: Warehouse, as_of: datetime | None = None, minutes: int = TRAILING_MINUTES
) -> DataFrame:
    """Read bars from `minutes` before `as_of`, with no upper bound. Earlier hours are pruned.

    If `as_of` is None, the window is relative to the current time whenever the result is queried.
    """
    start = in_utc(as_of) - timedelta(minutes=minutes)
    now = F.current_timestamp() if as_of is None else F.lit(in_utc(as_of))
    bars = warehouse.table(schemas.FACT_INTRADAY).read_since(start)
    recent = bars.filter(F.col("ts_utc") >= shift_time(now, -minutes))
    symbols = warehouse.read(schemas.DIM_SYMBOL)
    return with_symbol(recent.select("symbol_id", "ts_utc", *schemas.OHLCV), symbols)
