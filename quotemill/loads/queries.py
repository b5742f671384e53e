"""Queries that each run one load on a fork of the tables in `data_dir` and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import defaults, schemas
from quotemill.loads import daily, dimensions, intraday, staging
from quotemill.schemas import (
    DIM_DATE,
    DIM_SYMBOL,
    FACT_INTRADAY,
    OHLCV,
    STG_INTRADAY,
    STG_PRICE,
)
from quotemill.storage.warehouse import Warehouse

CONFLICTS_SCHEMA = (
    "symbol_id bigint, symbol string, ts_utc timestamp, "
    "staged_rows bigint, first_seq bigint, last_seq bigint, is_stored boolean"
)


def dim_symbol_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged symbols and return the symbol dimension, with new rows flagged by `is_new`.

    Existing rows keep their id and name. New rows get a null name and ids above all previous ones.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_PRICE, DIM_SYMBOL)
    before = warehouse.read(DIM_SYMBOL).selectExpr("symbol", "symbol_id AS earlier_id")
    dimensions.load_symbols(warehouse)
    after = warehouse.read(DIM_SYMBOL).join(before, "symbol", "left")
    return after.select(*DIM_SYMBOL.fields, F.isnull("earlier_id").alias("is_new"))


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged dates and return the date dimension.

    The dimension contains only dates with at least one price, rather than every calendar day, so it
    serves as the warehouse's trading calendar.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_PRICE, DIM_DATE)
    dimensions.load_dates(warehouse)
    return warehouse.read(DIM_DATE)


def fact_price_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_id: str | None = None,
    clock: datetime = defaults.LOAD_CLOCK,
) -> DataFrame:
    """Upsert one staged batch, or all pending batches, and return the price fact table.

    The grain is one row per symbol and date. Batches apply in staging order and overwrite all
    values, even with nulls. A batch with duplicate keys is rejected and recorded in `load_log`.
    """
    return _load_daily_fact(
        Warehouse(spark, data_dir), daily.PRICE_LOAD, batch_id, clock
    )


def fact_dividend_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_id: str | None = None,
    clock: datetime = defaults.LOAD_CLOCK,
) -> DataFrame:
    """Upsert one staged batch, or all pending batches, and return the dividend fact table.

    The grain is one row per symbol and ex-date, and a row keeps its id when its amount is updated.
    A batch with duplicate keys is rejected and recorded in `load_log`.
    """
    return _load_daily_fact(
        Warehouse(spark, data_dir), daily.DIVIDEND_LOAD, batch_id, clock
    )


def intraday_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged bars in a single load and return the intraday fact table.

    Rows for the same bar are aggregated to min/max prices and total volume, so a redelivered row
    doubles the volume. The result overwrites the existing bar, which keeps its id.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY, DIM_SYMBOL, FACT_INTRADAY)
    intraday.load_pending_bars(warehouse)
    return warehouse.read(FACT_INTRADAY).drop(*FACT_INTRADAY.lineage)


def intraday_strict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict intraday load and return its duplicate keys, or no rows if it succeeds.

    A strict load never merges rows. If a known symbol has a duplicate timestamp, the fact and
    staging tables are left unchanged. Each result row gives a key's staged row count and whether
    the key already exists in the fact table.
    """
    warehouse = Warehouse(spark, data_dir).fork(STG_INTRADAY, DIM_SYMBOL, FACT_INTRADAY)
    try:
        intraday.load_pending_bars(warehouse, strict=True)
    except intraday.DuplicateBarsError as error:
        return error.conflicts
    return spark.createDataFrame([], CONFLICTS_SCHEMA)


def _load_daily_fact(
    source: Warehouse, spec: daily.DailyLoadSpec, batch_id: str | None, clock: datetime
) -> DataFrame:
    warehouse = source.fork(spec.staging, *schemas.DIMENSIONS, spec.fact)
    if batch_id is None:
        daily.load_pending_batches(warehouse, spec, clock)
    else:
        daily.load_batch(warehouse, spec, batch_id, clock)
    return warehouse.read(spec.fact)
