"""Queries that run each batch job on a fork of the tables in `data_dir` and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import defaults, schemas
from quotemill.functions.symbols import Symbols
from quotemill.loads import daily
from quotemill.loads.intraday import load_pending_bars
from quotemill.marts import catalog, views
from quotemill.plans import backfill, catch_up, corrections, end_of_day, intraday, setup
from quotemill.schemas import DIMENSIONS, FACTS
from quotemill.session import run_concurrently, materialize
from quotemill.storage.warehouse import Warehouse

VIEW_TOTALS_SQL = """
    SELECT view_name, symbol, count(*) AS row_count, sum(value) AS value_sum
    FROM (
        SELECT 'vw_dividend_daily' AS view_name, symbol, dividend AS value FROM vw_dividend_daily
        UNION ALL SELECT 'vw_price_daily', symbol, close FROM vw_price_daily
        UNION ALL SELECT 'vw_intraday_last_30m', symbol, close FROM vw_intraday_last_30m
    )
    GROUP BY view_name, symbol
"""


def warehouse_setup(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.LIVE_CLOCK
) -> DataFrame:
    """Set up a new warehouse from the source tables and return row counts for its 13 objects.

    Validates and copies eight tables, builds the two materialized marts and registers all five
    marts for SQL access. Each count comes from reading the object back.
    """
    source = Warehouse(spark, data_dir)
    warehouse = setup.set_up_warehouse(spark, source.fork().root.path, clock, source)
    return setup.build_inventory(warehouse, clock)


def end_of_day_resume(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.LOAD_CLOCK
) -> DataFrame:
    """Resume the nightly job after staging and return the outcome of each pending batch.

    One row per fact table and batch shows whether the batch was loaded or rejected, and how many of
    its rows were dropped as unknown, inserted or updated.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        schemas.STG_PRICE, schemas.STG_DIVIDEND, *DIMENSIONS, *FACTS
    )
    return end_of_day.finish_end_of_day(warehouse, clock).drop(
        "download_id", "loaded_at"
    )


def intraday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-minute job once over all staged bars and return the candle mart.

    Staged duplicates of a bar are merged into one, which overwrites the existing bar regardless of
    age. Returns one row per symbol and five-minute interval with a bar, for dates in the date
    dimension.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        schemas.STG_INTRADAY, *DIMENSIONS, schemas.FACT_INTRADAY
    )
    intraday.run_intraday(warehouse)
    return warehouse.read(schemas.CANDLES_MART)


def returns_restatement(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.LOAD_CLOCK
) -> DataFrame:
    """Apply the staged prices as corrections and return the restated rows of the returns mart.

    A close affects the moving averages of its own row and the next 49, so only those rows are
    recomputed and merged into the mart. The fork's mart is first built from its fact table.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        schemas.STG_PRICE, *DIMENSIONS, schemas.FACT_PRICE
    )
    restated_df = corrections.apply_corrections(warehouse, clock)
    return restated_df.drop("symbol_id", "date_sk", "adj_close")


def intraday_backfill_job(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Backfill from all polled bars and return the restated candles.

    The latest polled version of a bar overwrites the existing one, so its volume is counted once.
    Returns one row per symbol and five-minute interval with a backfilled bar, for dates in the date
    dimension.
    """
    source = Warehouse(spark, data_dir)
    warehouse = source.fork(*DIMENSIONS, schemas.FACT_INTRADAY)
    return backfill.run_backfill(
        warehouse, source.read(schemas.VENDOR_INTRADAY), symbols
    )


def schedule_catch_up(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.LOAD_CLOCK
) -> DataFrame:
    """Process the staging backlog under its scheduled runs and return the run log.

    Five-minute runs are scheduled from 15:00 to 22:55 and the nightly run at 23:30, on weekdays in
    Warsaw time. One row per run gives its staged and dropped row counts, and the total row counts
    of the fact tables and candle mart after it.
    """
    warehouse = Warehouse(spark, data_dir).fork(*schemas.STAGING, *DIMENSIONS, *FACTS)
    catch_up.catch_up(warehouse, clock)
    return warehouse.read(catch_up.RUN_LOG)


def views_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-symbol row counts and sums of the three SQL views before and after loading staging.

    Both results come from the same query in the same session. In between, the fact tables are
    loaded using the existing dimensions and the clock advances by four days.
    """
    warehouse = Warehouse(spark, data_dir).fork(*schemas.STAGING, *DIMENSIONS, *FACTS)
    for name in (catalog.PRICE_VIEW, catalog.DIVIDEND_VIEW, catalog.TRAILING_VIEW):
        catalog.register_mart(warehouse, name, defaults.LIVE_CLOCK)

    def snapshot_totals(phase: str) -> DataFrame:
        return materialize(
            spark.sql(VIEW_TOTALS_SQL).select(F.lit(phase).alias("phase"), "*")
        )

    before_df = snapshot_totals("before")
    run_concurrently(
        spark,
        lambda: daily.load_pending_batches(
            warehouse, daily.PRICE_LOAD, defaults.FEED_CLOCK
        ),
        lambda: daily.load_pending_batches(
            warehouse, daily.DIVIDEND_LOAD, defaults.FEED_CLOCK
        ),
        lambda: load_pending_bars(warehouse),
    )
    catalog.advance_clock(spark, defaults.FEED_CLOCK)
    return before_df.union(snapshot_totals("after"))
