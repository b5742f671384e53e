"""The returns mart: daily and log returns, moving averages and annualised volatility.

Windows count rows rather than calendar days, and produce values from a symbol's first row onwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import ANNUALIZATION_FACTOR, price_ratio
from quotemill.marts import views
from quotemill.operators.series import (
    by_symbol,
    moving_mean,
    cumulative_window,
    with_moving_totals,
)
from quotemill.quality.rules import require_unique_steps
from quotemill.schemas import DIM_DATE, DIMENSIONS, FACT_PRICE, RETURNS_MART
from quotemill.session import run_concurrently
from quotemill.storage.table import get_table_versions
from quotemill.storage.warehouse import Warehouse

SHORT_WINDOW_DAYS = 20
LONG_WINDOW_DAYS = 50
PRICE_COLUMNS = ("symbol_id", "symbol", "date_sk", "trade_date", "close", "adj_close")


def compute_daily_returns(
    prices: DataFrame,
    sma_days: Sequence[int] = (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS),
    volatility_days: int = SHORT_WINDOW_DAYS,
) -> DataFrame:
    """Add returns, `sma_<n>` moving averages and volatility, using one shuffle and one sort."""
    ratio = price_ratio(F.col("close"), F.lag("close").over(by_symbol()))
    stddev = F.stddev_samp("daily_return").over(
        by_symbol().rowsBetween(1 - volatility_days, 0)
    )
    return (
        with_moving_totals(prices.withColumn("ratio", ratio), "close", sma_days)
        .withColumn("daily_return", F.col("ratio") - 1)
        .select(
            *prices.columns,
            "daily_return",
            F.ln("ratio").alias("log_return"),
            *[moving_mean(days).alias(f"sma_{days}") for days in sma_days],
            (stddev * ANNUALIZATION_FACTOR).alias(f"vol_{volatility_days}d_annualized"),
        )
    )


def compute_returns(warehouse: Warehouse) -> DataFrame:
    """Compute the full returns mart from the stored prices."""
    return compute_daily_returns(views.prices(warehouse)).select(*RETURNS_MART.fields)


def refresh_returns(warehouse: Warehouse) -> None:
    """Fully refresh the mart. Readers see the old version until the new one passes validation."""
    mart = warehouse.table(RETURNS_MART)
    source_versions = _get_source_versions(warehouse)
    mart.replace(
        compute_returns(warehouse), marks=source_versions, check=_require_unique_dates
    )


def refresh_returns_if_stale(warehouse: Warehouse) -> None:
    """Refresh the mart unless it matches the current price fact and dimension versions."""
    if warehouse.table(RETURNS_MART).marks != _get_source_versions(warehouse):
        refresh_returns(warehouse)


def correct_prices(
    warehouse: Warehouse, changes: DataFrame, snapshot: Warehouse
) -> DataFrame:
    """Upsert prices into the fact table, then upsert and return the affected mart rows.

    Price history is read from `snapshot`, taken before the changes' new members were added to the
    dimensions. Falls back to a full refresh if the mart is stale relative to that snapshot, or if
    a new date matches previously orphaned fact rows.
    """
    fact = warehouse.table(FACT_PRICE)
    mart = warehouse.table(RETURNS_MART)
    new_dates = warehouse.read(DIM_DATE).subtract(snapshot.read(DIM_DATE))
    changes, months = fact.pin(changes)
    resolved_orphans = fact.read(months).join(
        F.broadcast(new_dates), "date_sk", "left_semi"
    )
    is_current = mart.marks == _get_source_versions(snapshot) | get_table_versions(
        [fact]
    )
    _, is_complete, (restated, mart_partitions) = run_concurrently(
        warehouse.spark,
        lambda: fact.upsert(changes.withColumnRenamed("trade_date", "date"), months),
        resolved_orphans.isEmpty,
        lambda: mart.pin(
            compute_affected_returns(
                views.prices(snapshot).select(*PRICE_COLUMNS), changes
            )
        ),
    )
    if is_current and is_complete:
        mart.upsert(
            restated,
            mart_partitions,
            marks=_get_source_versions(warehouse) | get_table_versions([fact]),
        )
    else:
        refresh_returns(warehouse)
    return restated


def compute_affected_returns(prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute the mart rows affected by upserting `changes` into `prices`.

    A changed close affects its own row and the next 49. Unchanged symbols are skipped, as is
    history outside the lookback window of a symbol's first change.
    """
    history = prices.join(
        changes.select("symbol_id").distinct(), "symbol_id", "left_semi"
    )
    existing = history.withColumn("is_changed", F.lit(False))
    updates = changes.select(*prices.columns, F.lit(True).alias("is_changed"))
    dedup_window = Window.partitionBy("symbol_id").orderBy("trade_date", "is_changed")
    changed_day_no = F.when(F.col("is_changed"), F.col("day_no"))
    relevant = (
        existing.unionByName(updates)
        .withColumn("next_date", F.lead("trade_date").over(dedup_window))
        .filter("next_date IS DISTINCT FROM trade_date")
        .withColumn("day_no", F.row_number().over(by_symbol()))
        .withColumns(
            {
                "first_change": F.min(changed_day_no).over(
                    Window.partitionBy("symbol_id")
                ),
                "last_change": F.max(changed_day_no).over(cumulative_window()),
            }
        )
        .filter(f"first_change - day_no < {LONG_WINDOW_DAYS}")
    )
    affected = compute_daily_returns(relevant).filter(
        f"day_no - last_change < {LONG_WINDOW_DAYS}"
    )
    return affected.select(*RETURNS_MART.fields)


def _get_source_versions(warehouse: Warehouse) -> dict[str, int]:
    return get_table_versions(
        [warehouse.table(spec) for spec in (FACT_PRICE, *DIMENSIONS)]
    )


def _require_unique_dates(written: DataFrame) -> None:
    require_unique_steps(RETURNS_MART, written, F.unix_date("trade_date"))
