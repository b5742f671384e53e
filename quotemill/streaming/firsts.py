"""Streams that emit only the first row per deduplication key: distinct bars and price alerts.

The output table also serves as the deduplication state, so replaying a micro-batch is idempotent.
Output is append-only, so deliveries are processed in full and must arrive in `seq` order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.analytics.intraday import get_positive_daily_closes
from quotemill.functions.clock import date_of
from quotemill.functions.numbers import PRICE_TYPE, percent_change
from quotemill.marts import views
from quotemill.operators.asof import asof_join
from quotemill.operators.ranking import first_row_per_group, last_row_per_group
from quotemill.schemas import BAR_VALUES, DIMENSIONS, FACT_PRICE
from quotemill.session import materialize
from quotemill.storage.partitioning import by_date, by_utc_hour
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import Table
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.runner import EVERY_MINUTE, MicroBatch, TriggerConfig

ALERT_PERCENT = 3

BAR_CONTENT = {"symbol": "string", "ts_utc": "timestamp", **BAR_VALUES}
DISTINCT_BARS = TableSpec(
    "distinct_bars",
    {"seq": "bigint", **BAR_CONTENT, "staged_at": "timestamp"},
    key=("symbol", "ts_utc", "seq"),
    partitioning=by_utc_hour("ts_utc"),
)

PRICE_ALERTS = TableSpec(
    "price_alerts",
    {
        "symbol": "string",
        "bar_date": "date",
        "direction": "string",
        "seq": "bigint",
        "ts_utc": "timestamp",
        "close": PRICE_TYPE,
        "prev_close": PRICE_TYPE,
        "change_pct": "double",
    },
    key=("symbol", "bar_date", "direction"),
    partitioning=by_date("bar_date"),
)


class RecentClosesCache:
    """Cache of each symbol's recent daily closes, the only history needed to evaluate incoming bars.

    Daily prices are reloaded only when the source tables change or an earlier date is requested,
    rather than on every micro-batch.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._versions: list[int] = []
        self._since = date.max
        self._closes: DataFrame | None = None

    def since(self, start_date: date) -> DataFrame:
        """Return at least the positive closes from `start_date` onward, plus each symbol's last one before it."""
        tables = map(self._warehouse.table, (FACT_PRICE, *DIMENSIONS))
        versions = [table.version.number for table in tables]
        if versions != self._versions or start_date < self._since:
            closes = get_positive_daily_closes(views.prices(self._warehouse), "symbol")
            # All earlier dates share a null group key, so each task keeps only one such row per symbol.
            bucketed = closes.withColumn(
                "day", F.when(F.col("prev_date") >= start_date, F.col("prev_date"))
            )
            self._closes = materialize(
                last_row_per_group(bucketed, ["symbol", "day"], "prev_date").drop("day")
            )
            self._versions, self._since = versions, start_date
        return self._closes


def start_distinct_bars(
    warehouse: Warehouse, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Deduplicate identical bars with no time limit, keeping the first occurrence and every revision."""

    def process_batch(batch: MicroBatch) -> None:
        target_table = warehouse.table(DISTINCT_BARS)
        bars = batch.rows.select(*DISTINCT_BARS.fields)
        _append_first_occurrences(
            target_table, target_table.partitions_of(bars), bars, list(BAR_CONTENT)
        )

    return runner.start_staged_bars_stream(
        warehouse, DISTINCT_BARS.name, process_batch, pace
    )


def start_price_alerts(
    warehouse: Warehouse,
    pace: TriggerConfig = EVERY_MINUTE,
    percent: int = ALERT_PERCENT,
) -> StreamingQuery:
    """Alert once per symbol, day and direction when a bar moves at least `percent` from the previous close."""
    closes_cache = RecentClosesCache(warehouse)
    close = F.col("close")
    prev_close = F.col("prev_close")
    direction = F.when(100 * close >= (100 + percent) * prev_close, "up").when(
        100 * close <= (100 - percent) * prev_close, "down"
    )

    def process_batch(batch: MicroBatch) -> None:
        alerts_table = warehouse.table(PRICE_ALERTS)
        bars = batch.rows.filter("close > 0").select("symbol", "seq", "ts_utc", "close")
        bars = bars.withColumn("bar_date", date_of("ts_utc"))
        if partitions := alerts_table.partitions_of(bars):
            daily_closes = closes_cache.since(date.fromisoformat(partitions[0]))
            candidate_alerts = (
                asof_join(bars, daily_closes, "symbol", "bar_date", "prev_date")
                .withColumn("direction", direction)
                .withColumn("change_pct", percent_change(close, prev_close))
                .filter("direction IS NOT NULL")
            )
            _append_first_occurrences(
                alerts_table, partitions, candidate_alerts, PRICE_ALERTS.key
            )

    return runner.start_staged_bars_stream(
        warehouse, PRICE_ALERTS.name, process_batch, pace
    )


def _append_first_occurrences(
    table: Table, partitions: list[str], df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append the lowest-`seq` row for each key not yet in the table. Struct keys make the join null-safe."""
    existing_keys = table.read(partitions).select(F.struct(*key_cols).alias("kind"))
    candidates = df.withColumn("kind", F.struct(*key_cols)).drop(*key_cols)
    new_rows = first_row_per_group(candidates, ["kind"], "seq").join(
        existing_keys, "kind", "left_anti"
    )
    table.append(new_rows.select("kind.*", "*"))
