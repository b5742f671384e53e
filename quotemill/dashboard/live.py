"""Live dashboard pages, computed from the bars in the trailing window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time
from quotemill.operators.ranking import top_n_per_group
from quotemill.operators.scan import chunk_by, max_before, prefix_scan, sum_after
from quotemill.schemas import OHLCV

RECENT_TICKS_LIMIT = 50
TAIL_BARS = 10
CHUNK_MINUTES = 15


def latest_ticks(bars: DataFrame, limit: int = RECENT_TICKS_LIMIT) -> DataFrame:
    """Return the latest `limit` bars per symbol, ranked by `recency` (1 is the latest)."""
    latest = top_n_per_group(bars, ["symbol"], [F.desc("ts_utc")], limit, "recency")
    return latest.select("symbol", "ts_utc", "recency", *OHLCV)


def compute_deltas(bars: DataFrame, tail: int = TAIL_BARS) -> DataFrame:
    """Compute close-to-close changes, oldest first, flagging each symbol's last `tail` bars."""
    scanned = prefix_scan(
        chunk_by(bars, floor_time("ts_utc", CHUNK_MINUTES)),
        keys=["symbol"],
        order=["ts_utc"],
        previous=max_before(F.struct("ts_utc", "close")),
        later_bars=sum_after(F.lit(1)),
    )
    return scanned.select(
        "symbol",
        "ts_utc",
        *OHLCV,
        (F.col("close") - F.col("previous.close")).alias("delta"),
        (F.col("later_bars") < tail).alias("in_tail"),
    ).orderBy("symbol", "ts_utc")


def compute_tail_deltas(bars: DataFrame, tail: int = TAIL_BARS) -> DataFrame:
    """Compute only the rows that `compute_deltas` flags, using `tail + 1` bars per symbol."""
    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts_utc"))
    return (
        latest_ticks(bars, tail + 1)
        .withColumn("delta", F.col("close") - prev_close)
        .filter(F.col("recency") <= tail)
        .drop("recency")
    )
