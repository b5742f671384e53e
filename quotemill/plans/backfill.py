"""Backfill minute bars missed by the streaming jobs, using the full history of polled bars."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time, in_utc
from quotemill.functions.symbols import Symbols, matches_symbols
from quotemill.loads.intraday import with_symbol_id
from quotemill.marts.candles import refresh_candles
from quotemill.operators.bars import CANDLE_MINUTES
from quotemill.schemas import CANDLE_VALUES, CANDLES_MART, DIM_SYMBOL, FACT_INTRADAY
from quotemill.sources.vendor import final_bars
from quotemill.storage.warehouse import Warehouse


def run_backfill(
    warehouse: Warehouse,
    polls_df: DataFrame,
    symbols: Symbols = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert the latest version of each polled bar from `since` (inclusive) to `until` (exclusive).

    The bars bypass staging, so their duplicates aren't merged by a load and pending staged rows are
    unaffected. The job is idempotent. Returns the restated candles that contain a backfilled bar,
    with their `bar_count`.
    """
    bars_df = final_bars(polls_df.filter(matches_symbols(symbols)))
    if since:
        bars_df = bars_df.filter(F.col("ts_utc") >= in_utc(since))
    if until:
        bars_df = bars_df.filter(F.col("ts_utc") < in_utc(until))
    fact_table = warehouse.table(FACT_INTRADAY)
    changes_df, hours = fact_table.pin(
        with_symbol_id(bars_df, warehouse.read(DIM_SYMBOL))
    )
    fact_table.upsert(changes_df, hours)
    refresh_candles(warehouse)

    join_keys = ["symbol_id", "ts_5m"]
    candle_ts = floor_time("ts_utc", CANDLE_MINUTES).alias("ts_5m")
    counts_df = (
        fact_table.read(hours)
        .groupBy("symbol_id", candle_ts)
        .agg(F.count("*").alias("bar_count"))
    )
    affected_df = counts_df.join(
        changes_df.select("symbol_id", candle_ts).distinct(), join_keys, "left_semi"
    )
    restated_df = warehouse.table(CANDLES_MART).read(hours).join(affected_df, join_keys)
    return restated_df.select("symbol", "ts_5m", *CANDLE_VALUES, "bar_count")
