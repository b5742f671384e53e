"""Apply staged prices as corrections without waiting for the nightly rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import in_utc
from quotemill.loads.dimensions import load_dimensions
from quotemill.marts.returns import correct_prices, refresh_returns_if_stale
from quotemill.schemas import DAILY_VALUES, DIMENSIONS, FACT_PRICE, STG_PRICE
from quotemill.storage.warehouse import Warehouse


def apply_corrections(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Upsert the latest staged version of each price and merge the affected returns into the mart.

    Batches are never rejected: rows are deduplicated by key, keeping the most recently staged and
    breaking ties by the highest close. Returns the restated rows of the mart, which afterwards
    matches a full rebuild.
    """
    refresh_returns_if_stale(warehouse)
    snapshot_before = warehouse.snapshot(FACT_PRICE, *DIMENSIONS)
    with warehouse.journal(STG_PRICE).consuming() as claim:
        load_dimensions(warehouse, claim.rows)
        corrections_df = _get_latest_versions(warehouse, claim.rows, in_utc(clock))
        return correct_prices(warehouse, corrections_df, snapshot_before)


def _get_latest_versions(
    warehouse: Warehouse, staged_df: DataFrame, clock: datetime
) -> DataFrame:
    symbols_df, dates_df = map(warehouse.read, DIMENSIONS)
    other_cols = [name for name in DAILY_VALUES if name != "close"]
    return (
        staged_df.groupBy("symbol", "date_value")
        .agg(F.max(F.struct("load_ts", "close", *other_cols)).alias("latest"))
        .join(F.broadcast(dates_df), "date_value")
        .join(symbols_df, "symbol")
        .selectExpr(
            "symbol_id", "symbol", "date_sk", "date_value AS trade_date", "latest.*"
        )
        .withColumn("load_ts", F.lit(clock))
    )
