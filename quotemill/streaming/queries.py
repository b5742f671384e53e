"""Queries that run a stream on a fork of the tables in `data_dir` until it catches up, then return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import defaults, schemas
from quotemill.schemas import (
    DIM_SYMBOL,
    DIMENSIONS,
    FACT_INTRADAY,
    STG_INTRADAY,
    VENDOR_INTRADAY,
)
from quotemill.sources.messages import BAR_FIELDS, decode_messages
from quotemill.sources.topic import FolderTopic
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import (
    boards,
    consumer,
    firsts,
    loaders,
    monitors,
    producer,
    windows,
)
from quotemill.streaming.chain import start_feed_to_candles
from quotemill.streaming.live_page import PAGE_CHANGES, start_live_page
from quotemill.streaming.runner import AVAILABLE_NOW, TriggerConfig


def intraday_direct_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Load each poll's latest bar directly into the intraday fact table and return the table.

    This path bypasses the topic. When several polls end with the same bar, the latest poll takes
    precedence, so volumes are never summed.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        VENDOR_INTRADAY, DIM_SYMBOL, FACT_INTRADAY
    )
    loaders.start_direct_load(
        warehouse, _read_poll_stream(warehouse, pace), pace
    ).awaitTermination()
    return warehouse.read(FACT_INTRADAY).drop(*FACT_INTRADAY.lineage)


def intraday_producer_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Run the producer on the polls and return its published messages, decoded.

    For active symbols, each poll's last bar is published as JSON unless the symbol's previous
    message had the same bar timestamp.
    """
    warehouse = Warehouse(spark, data_dir).fork(VENDOR_INTRADAY, DIM_SYMBOL)
    topic = _get_tick_topic(warehouse)
    producer.start_producer(
        warehouse, _read_poll_stream(warehouse, pace), topic, pace
    ).awaitTermination()
    return decode_messages(topic.journal.read()).selectExpr(
        "msg_offset AS poll_id", "string(msg_key) AS msg_key", *BAR_FIELDS
    )


def intraday_consumer_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Consume the tick topic from the earliest offsets and return the staged bars.

    Redelivered messages are deduplicated. Malformed messages are quarantined in
    `unreadable_messages` with their raw bytes and don't stop the stream.
    """
    warehouse = Warehouse(spark, data_dir).fork(schemas.TICK_MESSAGES)
    consumer.start_consumer(
        warehouse, _get_tick_topic(warehouse), "earliest", pace
    ).awaitTermination()
    return warehouse.read(STG_INTRADAY).select(*consumer.MESSAGE_ID, *BAR_FIELDS)


def intraday_scheduled_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Process the staged bars in five-minute loads and return the candle mart.

    Rows staged in the same five-minute window are merged, and a later load overwrites an earlier
    load's version of a bar. Late bars always restate their candles.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        STG_INTRADAY, *DIMENSIONS, FACT_INTRADAY
    )
    loaders.start_scheduled_load(warehouse, pace).awaitTermination()
    return warehouse.read(schemas.CANDLES_MART)


def intraday_feed_to_candles(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Run the polls through the producer, topic, consumer and loader, and return the candles.

    Each of the three streams has its own checkpoint. A bar is assigned to the load for the
    five-minute window in which it was polled.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        VENDOR_INTRADAY, *DIMENSIONS, FACT_INTRADAY
    )
    start_feed_to_candles(
        warehouse, _read_poll_stream(warehouse, pace), _get_tick_topic(warehouse), pace
    )
    return warehouse.read(schemas.CANDLES_MART).select(
        "symbol", "ts_5m", *schemas.CANDLE_VALUES
    )


def stream_live_window(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: datetime = defaults.FEED_CLOCK,
) -> DataFrame:
    """Load the staged bars and return each symbol's last ten bars of the trailing 30 minutes.

    Each row includes its delta from the previous bar. The table is published after every load, and
    bars expire from it as the clock advances.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY, DIM_SYMBOL, FACT_INTRADAY)
    publishers = [boards.make_live_window_publisher(lambda: clock)]
    loaders.start_scheduled_load(warehouse, pace, publishers).awaitTermination()
    return warehouse.read(boards.LIVE_WINDOW)


def live_page_refresh(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: datetime = defaults.END_OF_TIME,
) -> DataFrame:
    """Return the live page's change log, with a refresh every five seconds until all bars have expired.

    Each row holds a symbol's bar count for the trailing 30 minutes and the latest bar's timestamp,
    close and delta. A refresh includes the stored bars and the last bar of each poll made by then.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        VENDOR_INTRADAY, DIM_SYMBOL, FACT_INTRADAY
    )
    polls = _read_poll_stream(warehouse, pace)
    first_refresh = defaults.FIRST_REFRESH
    start_live_page(warehouse, polls, pace, lambda: clock, first_refresh=first_refresh)
    return warehouse.read(PAGE_CHANGES)


def stream_latest_quote(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the quote board with the latest close per symbol.

    The latest bar timestamp is selected, with ties broken by latest arrival. Out-of-order rows never
    appear on the board and are counted in `late_rows`.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY)
    boards.start_quote_board(warehouse, pace).awaitTermination()
    return warehouse.read(boards.QUOTE_BOARD)


def stream_distinct_bars(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the feed with redelivered duplicates removed.

    Only the first row with a given symbol, timestamp and values is kept. Revisions differ in at
    least one value, so they are also kept.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY)
    firsts.start_distinct_bars(warehouse, pace).awaitTermination()
    return warehouse.read(firsts.DISTINCT_BARS)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the first bar per symbol, day and direction that moves at least 3% from the previous close.

    The previous close is the last positive daily close before the bar's UTC date. Alerts are never
    retracted, even if the bar is later revised.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        STG_INTRADAY, *DIMENSIONS, schemas.FACT_PRICE
    )
    firsts.start_price_alerts(warehouse, pace).awaitTermination()
    return warehouse.read(firsts.PRICE_ALERTS)


def stream_timely_candles(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return five-minute candles built from bars that arrived within ten minutes of the candle's end.

    The latest on-time version of each bar is used. Late rows go to `late_bars`, so a candle is final
    once its allowed lateness has elapsed.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY)
    windows.start_timely_candles(warehouse, pace).awaitTermination()
    return warehouse.read(windows.TIMELY_CANDLES)


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return each symbol's price range and volume over 30-minute windows that slide every five minutes.

    There is one row per symbol and non-empty window, and each bar falls in six windows. The latest
    version of a bar is used, no matter how late it arrives.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY)
    windows.start_sliding_activity(warehouse, pace).awaitTermination()
    return warehouse.read(windows.SLIDING_ACTIVITY)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the sessions during which each symbol's feed was active.

    A gap of more than ten minutes between arrivals starts a new session, so outages appear as gaps
    between rows. Open sessions are included.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY)
    monitors.start_feed_sessions(warehouse, pace).awaitTermination()
    return warehouse.read(monitors.FEED_SESSIONS)


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return how many times each poll's last bar was staged within ten minutes, and the first match time.

    The window extends ten minutes before and after the poll. A `match_count` of 0 means the vendor
    had the bar but the feed didn't deliver it in time.
    """
    warehouse = Warehouse(spark, data_dir).fork(VENDOR_INTRADAY, STG_INTRADAY)
    monitors.start_delivery_audit(
        warehouse, _read_poll_stream(warehouse, pace), pace
    ).awaitTermination()
    return warehouse.read(monitors.DELIVERY_AUDIT).drop("polled_at")


def _read_poll_stream(warehouse: Warehouse, pace: TriggerConfig) -> DataFrame:
    return warehouse.journal(VENDOR_INTRADAY).stream(pace.batch_size)


def _get_tick_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(warehouse.journal(schemas.TICK_MESSAGES))
