"""Streams that maintain the small serving tables for live pages: the trailing window and the quote board."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.dashboard.live import compute_tail_deltas
from quotemill.functions.clock import in_utc
from quotemill.functions.numbers import PRICE_TYPE
from quotemill.marts.catalog import MARTS
from quotemill.marts.views import read_trailing_bars
from quotemill.operators.scan import chunk_evenly, max_before, prefix_scan
from quotemill.schemas import BAR_VALUES
from quotemill.storage import followers
from quotemill.storage.location import create_scratch_folder
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import Version
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.loaders import Publisher
from quotemill.streaming.runner import EVERY_FIVE_SECONDS, MicroBatch, TriggerConfig

LIVE_WINDOW = TableSpec(
    "live_window",
    {"symbol": "string", "ts_utc": "timestamp", **BAR_VALUES, "delta": "decimal(19,6)"},
    key=("symbol", "ts_utc"),
)

QUOTE_FIELDS = {
    "ts_utc": "timestamp",
    "close": PRICE_TYPE,
    "volume": "bigint",
    "seq": "bigint",
}
QUOTE_BOARD = TableSpec(
    "quote_board",
    {"symbol": "string", **QUOTE_FIELDS, "rows_seen": "bigint", "late_rows": "bigint"},
    key=("symbol",),
)


def make_live_window_publisher(clock: Callable[[], datetime] = in_utc) -> Publisher:
    """Return a scheduled-load publisher that writes each symbol's last ten bars of the trailing 30 minutes."""

    def publish(warehouse: Warehouse) -> None:
        warehouse.table(LIVE_WINDOW).replace(
            compute_tail_deltas(read_trailing_bars(warehouse, clock()))
        )

    return publish


def start_live_window(
    warehouse: Warehouse,
    pace: TriggerConfig = EVERY_FIVE_SECONDS,
    clock: Callable[[], datetime] = in_utc,
) -> StreamingQuery:
    """Publish the live window on an independent trigger, so bars expire even when no load is running."""
    publish = make_live_window_publisher(clock)
    ticks = runner.ticks(warehouse.spark)
    return runner.start_stream(
        warehouse, "live_window", ticks, lambda _: publish(warehouse), pace
    )


def start_mart_sync(
    warehouse: Warehouse, interval: str = "5 seconds"
) -> StreamingQuery:
    """Poll table versions to keep a reader's registered marts in sync with loads from other processes."""
    last_seen_versions: dict[str, int] = {}

    def poll_versions(*_) -> None:
        for name in {spec.name for specs in MARTS.values() for spec in specs}:
            if last_seen_versions.get(name) != (
                version := Version.latest(warehouse.root / name).number
            ):
                followers.notify(warehouse.root / name)
                last_seen_versions[name] = version

    checkpoint = create_scratch_folder(warehouse.spark, "following").path
    tick_writer = runner.ticks(warehouse.spark).writeStream.option(
        "checkpointLocation", checkpoint
    )
    return (
        tick_writer.foreachBatch(poll_versions).trigger(processingTime=interval).start()
    )


def start_quote_board(
    warehouse: Warehouse, pace: TriggerConfig = EVERY_FIVE_SECONDS
) -> StreamingQuery:
    """Maintain the latest close per symbol. Late bars are counted but never overwrite it."""

    def process_batch(batch: MicroBatch) -> None:
        board_table = warehouse.table(QUOTE_BOARD)
        if batch.is_new_to(board_table):
            quotes = batch.rows.filter("close IS NOT NULL").select(
                "symbol", *QUOTE_FIELDS
            )
            board_table.replace(
                update_quote_board(board_table.read(), quotes), marks=batch.marks
            )

    return runner.start_staged_bars_stream(
        warehouse, QUOTE_BOARD.name, process_batch, pace
    )


def update_quote_board(board: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge new quotes into the board, using each symbol's existing row as its accumulated state."""
    combined = board.unionByName(
        quotes.withColumns({"rows_seen": F.lit(1), "late_rows": F.lit(0)})
    )
    scanned = prefix_scan(
        chunk_evenly(combined, "symbol", "seq"),
        keys=["symbol"],
        order=["seq"],
        newest_before=max_before(F.col("ts_utc")),
    )
    is_late = F.expr("(ts_utc < newest_before) IS TRUE")
    on_time_seq = F.when(~is_late, F.col("seq"))
    return scanned.groupBy("symbol").agg(
        *[F.max_by(name, on_time_seq).alias(name) for name in QUOTE_FIELDS],
        F.sum("rows_seen").alias("rows_seen"),
        (F.sum("late_rows") + F.count_if(is_late)).alias("late_rows"),
    )
