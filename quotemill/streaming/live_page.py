"""Refresh the live page on an independent trigger and log every user-visible change.

A symbol's page changes only when a bar arrives or expires. All pending refreshes are therefore
computed together from those two event types rather than one at a time, so a stream that was
stopped for days catches up in one step and produces the same change log.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.dashboard.live import compute_deltas
from quotemill.functions.clock import in_utc
from quotemill.functions.numbers import PRICE_TYPE
from quotemill.marts.views import TRAILING_MINUTES, read_trailing_bars
from quotemill.operators.ranking import last_row_per_group, top_n_per_group
from quotemill.schemas import BAR_VALUES, DIM_SYMBOL, OHLCV
from quotemill.sources.vendor import of_active_symbols, offered_bars
from quotemill.storage.partitioning import by_utc_hour
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.loaders import start_direct_load
from quotemill.streaming.runner import EVERY_MINUTE, MicroBatch, TriggerConfig

BAR_KEY = ["symbol", "ts_utc"]
WINDOW = timedelta(minutes=TRAILING_MINUTES)
DISPLAY_FIELDS = {
    "bar_count": "bigint",
    "ts_utc": "timestamp",
    "close": PRICE_TYPE,
    "delta": "decimal(19,6)",
}

# Every revision of each bar. Initial snapshot rows have null poll columns. `version` is the table version.
PAGE_BARS = TableSpec(
    "live_page_bars",
    {
        "symbol": "string",
        "ts_utc": "timestamp",
        **BAR_VALUES,
        "poll_id": "bigint",
        "polled_at": "timestamp",
        "version": "bigint",
    },
    key=(*BAR_KEY, "poll_id"),
    lineage=("poll_id", "polled_at"),
    partitioning=by_utc_hour("ts_utc"),
)
LIVE_PAGE = TableSpec(
    "live_page",
    {
        "symbol": "string",
        "ts_utc": "timestamp",
        **BAR_VALUES,
        "delta": DISPLAY_FIELDS["delta"],
    },
    key=tuple(BAR_KEY),
)
PAGE_CHANGES = TableSpec(
    "live_page_changes",
    {"symbol": "string", "refreshed_at": "timestamp", **DISPLAY_FIELDS},
    key=("symbol", "refreshed_at"),
    partitioning=by_utc_hour("refreshed_at"),
)


class RefreshSchedule(NamedTuple):
    """A fixed-interval refresh schedule, indexed from 0 at `first`."""

    first: datetime
    step: timedelta

    def time_of(self, index: Column) -> Column:
        """Return the timestamp of the refresh at `index`."""
        return F.timestamp_micros(
            F.unix_micros(F.lit(self.first)) + index * self._step_micros
        )

    def first_from(self, epoch_micros: Column) -> Column:
        """Return the index of the first refresh at or after `epoch_micros`."""
        elapsed = epoch_micros - F.unix_micros(F.lit(self.first))
        step = F.lit(self._step_micros)
        return F.call_function("div", elapsed + F.pmod(-elapsed, step), step)

    @property
    def _step_micros(self) -> int:
        return self.step // timedelta(microseconds=1)


def start_live_page(
    warehouse: Warehouse,
    polls: DataFrame,
    pace: TriggerConfig = EVERY_MINUTE,
    clock: Callable[[], datetime] = in_utc,
    refresh_seconds: int = 5,
    first_refresh: datetime | None = None,
) -> list[StreamingQuery]:
    """Load polls on the `pace` trigger and independently refresh the page every `refresh_seconds`.

    Each refresh includes the stored bars and the polls made up to its timestamp. A poll that arrives
    after its refresh was logged appears in the next one. The schedule is fixed on the first run and
    starts at the current time by default. If `pace` has no interval, all work due as of `clock`
    completes before this function returns.
    """
    bars_table = warehouse.table(PAGE_BARS)
    if not bars_table.exists():
        first_at = in_utc(first_refresh or clock())
        snapshot = read_trailing_bars(warehouse, first_at).withColumn(
            "version", F.lit(1)
        )
        bars_table.replace(
            snapshot, marks={"first": first_at.isoformat(), "seconds": refresh_seconds}
        )

    def append_polled_bars(batch: MicroBatch) -> None:
        bars_table = warehouse.table(PAGE_BARS)
        if batch.is_new_to(bars_table):
            active_bars = of_active_symbols(batch.rows, warehouse.read(DIM_SYMBOL))
            version = F.lit(bars_table.version.number + 1)
            bars_table.append(
                active_bars.withColumn("version", version), marks=batch.marks
            )

    refresh_trigger = TriggerConfig(
        pace.interval and f"{bars_table.marks['seconds']} seconds"
    )
    start = partial(runner.start_stream, warehouse)
    ticks = runner.ticks(warehouse.spark)
    start_fns = [
        lambda: start_direct_load(warehouse, polls, pace),
        lambda: start(PAGE_BARS.name, offered_bars(polls), append_polled_bars, pace),
        lambda: start(
            LIVE_PAGE.name,
            ticks,
            lambda _: refresh(warehouse, clock()),
            refresh_trigger,
        ),
    ]
    return runner.start_streams(start_fns, wait=not pace.interval)


def refresh(warehouse: Warehouse, clock: datetime) -> None:
    """Log the changes for all refreshes due as of `clock` and publish the page for the latest one."""
    bars_table = warehouse.table(PAGE_BARS)
    change_log = warehouse.table(PAGE_CHANGES)
    first_at = datetime.fromisoformat(bars_table.marks["first"])
    step = timedelta(0, bars_table.marks["seconds"])
    schedule = RefreshSchedule(first_at, step)
    last_logged = change_log.marks.get("refresh", -1)
    last_due = (in_utc(clock) - first_at) // step
    if last_due <= last_logged:
        return
    since = first_at + max(last_logged, 0) * step - WINDOW
    min_refresh = F.when(
        F.col("version") > change_log.marks.get("bars", 0), last_logged + 1
    ).otherwise(last_logged)
    visible_from = F.greatest(
        schedule.first_from(F.unix_micros("polled_at")), min_refresh
    )
    revisions = bars_table.read_since(since).filter(F.col("ts_utc") >= since)
    revisions = revisions.withColumn("refresh", visible_from).filter(
        F.col("refresh") <= last_due
    )

    window_bars = revisions.filter(
        F.col("ts_utc") >= first_at + last_due * step - WINDOW
    )
    current_bars = last_row_per_group(
        window_bars.select(*BAR_KEY, *OHLCV, "poll_id"), BAR_KEY, F.struct("poll_id")
    )
    warehouse.table(LIVE_PAGE).replace(compute_deltas(current_bars))
    changes = compute_page_changes(revisions, schedule).filter(
        F.col("refresh").between(last_logged + 1, last_due)
    )
    change_log.append(
        changes.withColumn("refreshed_at", schedule.time_of(F.col("refresh"))),
        marks={"refresh": last_due, "bars": bars_table.version.number},
    )


def compute_page_changes(revisions: DataFrame, schedule: RefreshSchedule) -> DataFrame:
    """Return each symbol's page state after every refresh that changes it.

    The input's `refresh` column gives the refresh at which each revision becomes visible. Regardless
    of a symbol's bar count, at most three rows per refresh need sorting: the net change in bar count
    and the two latest incoming bars.
    """
    bar = F.struct("ts_utc", "poll_id", "close")
    incoming_bars = revisions.groupBy(*BAR_KEY, "refresh").agg(F.max(bar).alias("bar"))
    latest_two = top_n_per_group(
        incoming_bars, ["symbol", "refresh"], [F.desc("ts_utc")], 2, "turn"
    )
    visible_until_micros = F.unix_micros("ts_utc") + WINDOW // timedelta(microseconds=1)
    visible_ranges = incoming_bars.groupBy(*BAR_KEY).agg(
        F.min("refresh").alias("enters")
    )
    visible_ranges = visible_ranges.withColumn(
        "leaves", schedule.first_from(visible_until_micros + 1)
    )
    unpivot_expr = "stack(2, enters, 1, leaves, -1) AS (refresh, added)"
    count_deltas = visible_ranges.filter("enters < leaves").selectExpr(
        "symbol", unpivot_expr
    )
    count_deltas = count_deltas.groupBy("symbol", "refresh").agg(
        F.sum("added").alias("added")
    )

    # The older of this bar and the previous latest is a candidate for second-latest, unless their timestamps match.
    event_window = Window.partitionBy("symbol").orderBy("refresh", "turn")
    prev_latest = F.max("bar").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    second_candidate = F.when(
        prev_latest["ts_utc"] != F.col("bar.ts_utc"), F.least(prev_latest, "bar")
    )
    events = latest_two.unionByName(count_deltas, allowMissingColumns=True).withColumn(
        "second", second_candidate
    )
    per_refresh = events.groupBy("symbol", "refresh").agg(
        F.sum("added").alias("added"),
        F.max("bar").alias("bar"),
        F.max("second").alias("second"),
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("refresh")
    bar_count = F.zeroifnull(F.sum("added").over(cumulative_window))
    latest, second_latest = (
        F.max(name).over(cumulative_window) for name in ("bar", "second")
    )
    page = F.struct(
        bar_count.alias("bar_count"),
        latest["ts_utc"].alias("ts_utc"),
        latest["close"].alias("close"),
        F.when(bar_count > 1, latest["close"] - second_latest["close"]).alias("delta"),
    )
    pages = per_refresh.withColumn("page", F.when(bar_count > 0, page))
    changed = pages.withColumn("before", F.lag("page").over(cumulative_window)).filter(
        "NOT page <=> before"
    )
    return changed.select("symbol", "refresh", "page.*").fillna(0, ["bar_count"])
