"""Event-time window aggregations over a feed with bar revisions.

A revision replaces the previous version of a bar, which a running aggregate can't retract.
Instead, the latest version of each bar is stored and the affected hours are recomputed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import floor_time, shift_time
from quotemill.functions.numbers import PRICE_TYPE
from quotemill.operators.bars import CANDLE_MINUTES, candles
from quotemill.operators.ranking import last_row_per_group
from quotemill.schemas import BAR_VALUES, CANDLE_VALUES, STG_INTRADAY
from quotemill.session import run_concurrently
from quotemill.storage.partitioning import by_utc_hour, expand_hour_partitions
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import Table
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.runner import (
    EVERY_FIVE_MINUTES,
    EVERY_MINUTE,
    MicroBatch,
    TriggerConfig,
)

ALLOWED_LATENESS_MINUTES = 10
ACTIVITY_WINDOW_MINUTES = 30

LATEST_BARS = TableSpec(
    "latest_bars",
    {"symbol": "string", "ts_utc": "timestamp", **BAR_VALUES, "seq": "bigint"},
    key=("symbol", "ts_utc"),
    partitioning=by_utc_hour("ts_utc"),
)
TIMELY_BARS = replace(LATEST_BARS, name="timely_bars")
LATE_BARS = replace(STG_INTRADAY, name="late_bars")

TIMELY_CANDLES = TableSpec(
    "timely_candles",
    {"symbol": "string", "ts_5m": "timestamp", **CANDLE_VALUES, "bar_count": "bigint"},
    key=("symbol", "ts_5m"),
    partitioning=by_utc_hour("ts_5m"),
)

SLIDING_ACTIVITY = TableSpec(
    "sliding_activity",
    {
        "symbol": "string",
        "window_start": "timestamp",
        "bar_count": "bigint",
        "high": PRICE_TYPE,
        "low": PRICE_TYPE,
        "volume": "bigint",
    },
    key=("symbol", "window_start"),
    partitioning=by_utc_hour("window_start"),
)


def start_timely_candles(
    warehouse: Warehouse,
    pace: TriggerConfig = EVERY_MINUTE,
    grace_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> StreamingQuery:
    """Publish candles that are final `grace_minutes` after closing; send late rows to `LATE_BARS`.

    Lateness is based on each row's arrival time, so it doesn't depend on the stream's progress.
    """
    deadline = shift_time(
        floor_time("ts_utc", CANDLE_MINUTES), CANDLE_MINUTES + grace_minutes
    )
    is_on_time = F.col("staged_at") < deadline

    def process_batch(batch: MicroBatch) -> None:
        bars_table = warehouse.table(TIMELY_BARS)
        hours, _ = run_concurrently(
            warehouse.spark,
            lambda: _upsert_latest_bars(bars_table, batch.rows.filter(is_on_time)),
            lambda: warehouse.journal(LATE_BARS).append(
                batch.rows.filter(~is_on_time), batch.name
            ),
        )
        if hours:
            warehouse.table(TIMELY_CANDLES).replace(
                candles(bars_table.read(hours), "symbol"), hours
            )

    stream_df = runner.read_staged_bars_stream(warehouse, pace)
    return runner.start_stream(
        warehouse, TIMELY_CANDLES.name, stream_df, process_batch, pace
    )


def start_sliding_activity(
    warehouse: Warehouse, pace: TriggerConfig = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Maintain each symbol's price range and volume over 30-minute windows sliding by 5 minutes."""

    def process_batch(batch: MicroBatch) -> None:
        bars_table = warehouse.table(LATEST_BARS)
        if hours := _upsert_latest_bars(bars_table, batch.rows):
            # A window that starts late in an hour also includes bars from the next hour.
            stale_hours = expand_hour_partitions(hours, before=1, after=0)
            windows_df = sliding_activity(
                bars_table.read(expand_hour_partitions(hours, before=1, after=1))
            )
            recomputed_df = windows_df.filter(
                SLIDING_ACTIVITY.partition().isin(stale_hours)
            )
            warehouse.table(SLIDING_ACTIVITY).replace(recomputed_df, stale_hours)

    stream_df = runner.read_staged_bars_stream(warehouse, pace).select(
        *LATEST_BARS.fields
    )
    return runner.start_stream(
        warehouse, SLIDING_ACTIVITY.name, stream_df, process_batch, pace
    )


def sliding_activity(
    bars_df: DataFrame, window_minutes: int = ACTIVITY_WINDOW_MINUTES
) -> DataFrame:
    """Compute non-empty sliding windows, pre-aggregating bars into candles before the explode."""
    window_starts = [
        shift_time("ts_5m", -offset)
        for offset in range(0, window_minutes, CANDLE_MINUTES)
    ]
    return (
        candles(bars_df, "symbol")
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy("symbol", "window_start")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            F.max("high_5m").alias("high"),
            F.min("low_5m").alias("low"),
            F.sum("volume_5m").alias("volume"),
        )
    )


def _upsert_latest_bars(bars_table: Table, updates_df: DataFrame) -> list[str]:
    """Upsert bars, keeping the highest `seq` per key, and return the hour partitions written."""
    hours = bars_table.partitions_of(updates_df)
    if hours:
        versions_df = bars_table.read(hours).union(bars_table.spec.conform(updates_df))
        bars_table.replace(
            last_row_per_group(versions_df, bars_table.spec.key, "seq"), hours
        )
    return hours
