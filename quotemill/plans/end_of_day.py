"""Nightly job that stages vendor prices and dividends, then loads dimensions, facts and marts."""

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.clock import in_utc
from quotemill.loads import daily, staging
from quotemill.loads.dimensions import load_dimensions
from quotemill.marts.candles import refresh_candles
from quotemill.marts.returns import refresh_returns
from quotemill.session import run_concurrently
from quotemill.sources.vendor import (
    EVERYTHING,
    Request,
    extract_dividends,
    extract_prices,
)
from quotemill.storage.warehouse import Warehouse


def run_end_of_day(
    warehouse: Warehouse,
    raw_prices_df: DataFrame,
    raw_dividends_df: DataFrame,
    request: Request = EVERYTHING,
    clock: datetime | None = None,
) -> DataFrame:
    """Stage and load the vendor prices and dividends selected by `request`.

    Returns the run's load log entries, which identify any rejected downloads.
    """
    clock = in_utc(clock)
    run_concurrently(
        warehouse.spark,
        lambda: staging.stage_prices(
            warehouse, extract_prices(raw_prices_df, request), clock
        ),
        lambda: staging.stage_dividends(
            warehouse, extract_dividends(raw_dividends_df, request), clock
        ),
    )
    return finish_end_of_day(warehouse, clock)


def finish_end_of_day(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Run the post-staging steps for all pending batches and return their load log entries.

    The candle mart is also refreshed, because a day's bars only appear in it once that date is in
    the dimension. Unchanged dates keep their files, so a nightly run never scans all stored bars.
    """
    clock = in_utc(clock)
    load_dimensions(warehouse)
    price_log_df, dividend_log_df = run_concurrently(
        warehouse.spark,
        lambda: daily.load_pending_batches(warehouse, daily.PRICE_LOAD, clock),
        lambda: daily.load_pending_batches(warehouse, daily.DIVIDEND_LOAD, clock),
    )
    refresh_returns(warehouse)
    refresh_candles(warehouse)
    return price_log_df.union(dividend_log_df)


def run_dividend_load(
    warehouse: Warehouse,
    raw_dividends_df: DataFrame,
    request: Request = EVERYTHING,
    clock: datetime | None = None,
) -> DataFrame:
    """Stage and load only dividends, using the existing dimensions. Returns the load log entries."""
    clock = in_utc(clock)
    staging.stage_dividends(
        warehouse, extract_dividends(raw_dividends_df, request), clock
    )
    return daily.load_pending_batches(warehouse, daily.DIVIDEND_LOAD, clock)
