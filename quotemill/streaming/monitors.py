"""Feed monitoring streams that sessionize arrivals and audit the delivery of polled bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import date_of, floor_time, shift_time
from quotemill.operators.asof import count_events_in_window
from quotemill.operators.skew import skew_semi_join
from quotemill.sources.vendor import offered_bars
from quotemill.storage.partitioning import by_utc_day, by_utc_hour
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.runner import EVERY_MINUTE, MicroBatch, TriggerConfig

SILENCE_MINUTES = 10
DELIVERY_MINUTES = 10
BAR_KEY = ["symbol", "ts_utc"]

FEED_SESSIONS = TableSpec(
    "feed_sessions",
    {
        "symbol": "string",
        "first_staged_at": "timestamp",
        "last_staged_at": "timestamp",
        "row_count": "bigint",
        "newest_ts_utc": "timestamp",
    },
    key=("symbol", "first_staged_at"),
    partitioning=by_utc_day("last_staged_at"),
)

BAR_ARRIVALS = TableSpec(
    "bar_arrivals",
    {
        "symbol": "string",
        "ts_utc": "timestamp",
        "at": "timestamp",
        "micro_batch": "bigint",
        "weight": "bigint",
    },
    key=("symbol", "ts_utc", "at", "micro_batch"),
    partitioning=by_utc_hour("ts_utc"),
)

DELIVERY_AUDIT = TableSpec(
    "delivery_audit",
    {
        "poll_id": "bigint",
        "symbol": "string",
        "ts_utc": "timestamp",
        "match_count": "bigint",
        "first_staged_at": "timestamp",
        "polled_at": "timestamp",
    },
    key=("poll_id",),
    partitioning=by_utc_hour("ts_utc"),
)


def start_feed_sessions(
    warehouse: Warehouse,
    pace: TriggerConfig = EVERY_MINUTE,
    silence_minutes: int = SILENCE_MINUTES,
) -> StreamingQuery:
    """Sessionize each symbol's arrivals, allowing gaps of up to `silence_minutes` within a session.

    The table includes open sessions. Only date partitions whose sessions could still be extended are read.
    """

    def process_batch(batch: MicroBatch) -> None:
        sessions_table = warehouse.table(FEED_SESSIONS)
        lookback_date = date_of(shift_time(F.min("staged_at"), -silence_minutes))
        if batch.is_new_to(sessions_table) and (
            since := batch.rows.agg(lookback_date).first()[0]
        ):
            intervals = _build_arrival_intervals(batch.rows, silence_minutes).union(
                sessions_table.read_since(since)
            )
            merged = merge_session_intervals(intervals, silence_minutes)
            sessions_table.replace(
                merged, sessions_table.partitions_since(since), marks=batch.marks
            )

    stream_df = runner.read_staged_bars_stream(warehouse, pace).select(
        *BAR_KEY, "staged_at"
    )
    return runner.start_stream(
        warehouse, FEED_SESSIONS.name, stream_df, process_batch, pace
    )


def merge_session_intervals(intervals: DataFrame, silence_minutes: int) -> DataFrame:
    """Merge each symbol's arrival intervals that overlap or are at most `silence_minutes` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_staged_at")
    prev_max_end = F.max("last_staged_at").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_staged_at") > shift_time(
        prev_max_end, silence_minutes
    )
    return (
        intervals.withColumn("after_silence", is_new_session)
        .withColumn("session_no", F.count_if("after_silence").over(symbol_window))
        .groupBy("symbol", "session_no")
        .agg(
            F.min("first_staged_at").alias("first_staged_at"),
            F.max("last_staged_at").alias("last_staged_at"),
            F.sum("row_count").alias("row_count"),
            F.max("newest_ts_utc").alias("newest_ts_utc"),
        )
        .drop("session_no")
    )


def start_delivery_audit(
    warehouse: Warehouse,
    polls: DataFrame,
    pace: TriggerConfig = EVERY_MINUTE,
    minutes: int = DELIVERY_MINUTES,
) -> StreamingQuery:
    """Count how many times each poll's last bar was staged within `minutes` of the poll.

    A poll's audit row is written immediately and recomputed whenever its bar arrives, so either
    stream can lag the other by any amount of time.
    """

    def process_batch(batch: MicroBatch) -> None:
        arrivals_table = warehouse.table(BAR_ARRIVALS)
        audit_table = warehouse.table(DELIVERY_AUDIT)
        partitions = audit_table.partitions_of(batch.rows)
        new_arrivals = batch.rows.filter("poll_id IS NULL")
        if batch.is_new_to(arrivals_table):
            grouped_arrivals = new_arrivals.groupBy(
                *BAR_KEY, "at", F.lit(batch.number).alias("micro_batch")
            )
            arrivals_table.append(
                grouped_arrivals.agg(F.count("*").alias("weight")), marks=batch.marks
            )
        affected_polls = skew_semi_join(
            audit_table.read(partitions), new_arrivals, BAR_KEY
        )
        polls_to_audit = batch.rows.filter("poll_id IS NOT NULL").unionByName(
            affected_polls.selectExpr(*BAR_KEY, "polled_at AS at", "poll_id")
        )
        match_counts = count_events_in_window(
            polls_to_audit, arrivals_table.read(partitions), BAR_KEY, "at", minutes
        )
        column_mapping = {"at": "polled_at", "first_match": "first_staged_at"}
        audit_table.upsert(match_counts.withColumnsRenamed(column_mapping))

    polled_bars = offered_bars(polls).selectExpr(*BAR_KEY, "polled_at AS at", "poll_id")
    staged_bars = runner.read_staged_bars_stream(warehouse, pace).selectExpr(
        *BAR_KEY, "staged_at AS at"
    )
    stream_df = polled_bars.unionByName(staged_bars, allowMissingColumns=True)
    return runner.start_stream(
        warehouse, DELIVERY_AUDIT.name, stream_df, process_batch, pace
    )


def _build_arrival_intervals(arrivals: DataFrame, silence_minutes: int) -> DataFrame:
    """Pre-aggregate arrivals into one interval per symbol and `silence_minutes` tumbling window.

    Arrivals in the same window always belong to the same session, so even a high-volume symbol has
    at most one row per window to sort.
    """
    return (
        arrivals.groupBy("symbol", floor_time("staged_at", silence_minutes))
        .agg(
            F.min("staged_at").alias("first_staged_at"),
            F.max("staged_at").alias("last_staged_at"),
            F.count("*").alias("row_count"),
            F.max("ts_utc").alias("newest_ts_utc"),
        )
        .select(*FEED_SESSIONS.fields)
    )
