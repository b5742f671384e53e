"""Register the marts as temporary views for Spark SQL.

A registered view is refreshed whenever this process commits a new version of one of its source
tables. Use `streaming.boards.start_mart_sync` to also pick up commits from other processes.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import in_utc
from quotemill.marts import views
from quotemill.marts.candles import compute_candles
from quotemill.marts.returns import compute_returns
from quotemill.schemas import (
    CANDLES_MART,
    DIM_SYMBOL,
    DIMENSIONS,
    FACT_DIVIDEND,
    FACT_INTRADAY,
    FACT_PRICE,
    RETURNS_MART,
)
from quotemill.storage import followers
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

PRICE_VIEW = "vw_price_daily"
DIVIDEND_VIEW = "vw_dividend_daily"
TRAILING_VIEW = "vw_intraday_last_30m"
CLOCK_VARIABLE = "market_clock"

# Source tables for each mart.
MARTS = {
    PRICE_VIEW: (FACT_PRICE, *DIMENSIONS),
    DIVIDEND_VIEW: (FACT_DIVIDEND, *DIMENSIONS),
    TRAILING_VIEW: (FACT_INTRADAY, DIM_SYMBOL),
    RETURNS_MART.name: (RETURNS_MART, FACT_PRICE, *DIMENSIONS),
    CANDLES_MART.name: (CANDLES_MART, FACT_INTRADAY, *DIMENSIONS),
}


def read_mart(
    warehouse: Warehouse, name: str, clock: datetime | None = None
) -> DataFrame:
    """Read a mart's current state, computing it from the facts if it is not materialized."""

    def read_or_compute(
        spec: TableSpec, compute: Callable[[Warehouse], DataFrame]
    ) -> DataFrame:
        table = warehouse.table(spec)
        return table.read() if table.exists() else compute(warehouse)

    readers = {
        PRICE_VIEW: lambda: views.price_daily(warehouse),
        DIVIDEND_VIEW: lambda: views.dividend_daily(warehouse),
        TRAILING_VIEW: lambda: views.read_trailing_bars(warehouse, clock),
        RETURNS_MART.name: lambda: read_or_compute(RETURNS_MART, compute_returns),
        CANDLES_MART.name: lambda: read_or_compute(CANDLES_MART, compute_candles),
    }
    return readers[name]()


def register_mart(
    warehouse: Warehouse, name: str, clock: datetime | None = None
) -> DataFrame:
    """Register a mart as a temporary view and return its current contents.

    The trailing window is initially anchored at `clock`, or follows the wall clock if that is None.
    """
    spark = warehouse.spark
    base_view = f"{name}_bars" if name == TRAILING_VIEW else name

    def refresh_view() -> None:
        read_mart(warehouse, name, clock).createOrReplaceTempView(base_view)

    tables = [warehouse.root / spec.name for spec in MARTS[name]]
    followers.subscribe(spark, base_view, tables, refresh_view)
    if name == TRAILING_VIEW:
        advance_clock(spark, clock)
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {base_view}
                WHERE ts_utc >= coalesce({CLOCK_VARIABLE}, current_timestamp())
                                - INTERVAL {views.TRAILING_MINUTES} MINUTES
                ORDER BY symbol, ts_utc"""
        )
    return spark.table(name)


def register_marts(
    warehouse: Warehouse, clock: datetime | None = None
) -> dict[str, DataFrame]:
    """Register all five marts as temporary views."""
    return {name: register_mart(warehouse, name, clock) for name in MARTS}


def advance_clock(spark: SparkSession, clock: datetime | None) -> None:
    """Set the trailing view's reference time. Pass None to follow the wall clock."""
    literal = "NULL" if clock is None else f"TIMESTAMP '{in_utc(clock).isoformat()}'"
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {CLOCK_VARIABLE} TIMESTAMP DEFAULT {literal}"
    )


def query_marts(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Run SQL with `:named` parameters against the current state of the marts it references."""
    for name in MARTS:
        if name in statement.lower():
            register_mart(warehouse, name, clock)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
