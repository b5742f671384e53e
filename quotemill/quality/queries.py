"""Data quality checks and audits for the tables in `data_dir`. Writes go to a warehouse fork."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.marts import views
from quotemill.quality import coverage, feed, quarantine, revisions, rules, staging
from quotemill.schemas import (
    DIM_DATE,
    DIM_SYMBOL,
    DIMENSIONS,
    FACT_INTRADAY,
    STG_INTRADAY,
)
from quotemill.storage.warehouse import Warehouse


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, unique and foreign-key violations in the staging and fact tables.

    Returns one row per table and rule, including rules with no violations. Among rows that share a
    key, all but one count as violations.
    """
    return rules.check_warehouse(Warehouse(spark, data_dir).read)


def integrity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staging and fact table passes validation, and which rules it violates.

    Summarizes `integrity_checks` as a quality gate for a scheduler. Only blocking rules fail a
    table: new dates and symbols in staging, and revised bars, are listed as tolerated.
    """
    return rules.summarize_violations(integrity_checks(spark, data_dir))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that the dimension lookups would silently drop, by symbol and reason.

    A symbol is 'misspelt' if it differs from a known one only by ASCII case or surrounding spaces,
    and 'unknown' otherwise. Rows are checked against the current dimensions.
    """
    read = Warehouse(spark, data_dir).read
    return staging.dropped_rows(*map(read, schemas.STAGING), *map(read, DIMENSIONS))


def refused_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, date) keys that will make the nightly run reject a staged batch.

    Rows flagged `are_identical` can simply be deduplicated. The others have conflicting values.
    """
    tables = schemas.STG_PRICE, schemas.STG_DIVIDEND, *DIMENSIONS
    return staging.find_duplicate_keys(*map(Warehouse(spark, data_dir).read, tables))


def merge_distortion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merging duplicate bars with keeping the latest record, per symbol.

    The merge takes the maximum close and sums the volumes. This reports the number of bars whose
    close differs as a result, and the overcounted volume.
    """
    return staging.measure_merge_distortion(
        Warehouse(spark, data_dir).read(STG_INTRADAY)
    )


def bar_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars that validation quarantines, with the rejection reason.

    A bar fails for a missing or non-positive price, an open or close outside its low-high range, a
    negative volume, or a timestamp that is not minute-aligned or is later than its arrival. Only
    the first violation is reported.
    """
    source = Warehouse(spark, data_dir)
    screened = quarantine.screen_bars(source.fork(), source.read(STG_INTRADAY))
    return screened.quarantined.select("seq", "symbol", "ts_utc", "reason")


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each staged daily close.

    The stored close and all staged closes are ordered by load time, and each change in value starts
    a new version. The current version has a null `valid_to`.
    """
    warehouse = Warehouse(spark, data_dir).fork(
        schemas.STG_PRICE, schemas.FACT_PRICE, *DIMENSIONS
    )
    revisions.record_close_versions(warehouse)
    return warehouse.read(revisions.CLOSE_HISTORY).drop("batch_id")


def candle_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published candles that late or corrected bars in staging would change.

    Returns one row per existing candle that would differ in any value, with its new values and its
    old close and volume. No data is loaded.
    """
    warehouse = Warehouse(spark, data_dir)
    staged = warehouse.read(STG_INTRADAY)
    fact = warehouse.table(FACT_INTRADAY)
    bars = fact.read(fact.partitions_of(staged))
    return revisions.find_restated_candles(staged, bars, warehouse.read(DIM_SYMBOL))


def candles_awaiting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intraday data that the candle mart omits because its date is not in the dimension.

    Returns one row per missing UTC date, with distinct counts of symbols, bars and candles across
    both stored and staged bars.
    """
    read = Warehouse(spark, data_dir).read
    return coverage.find_missing_calendar_days(
        *map(read, (STG_INTRADAY, FACT_INTRADAY, *DIMENSIONS))
    )


def daily_intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored intraday bars with end-of-day prices.

    Returns one row per symbol and UTC date with bars. The `status` indicates whether the daily
    price is missing, or the bars fall outside its range or exceed its volume.
    """
    warehouse = Warehouse(spark, data_dir)
    bars = warehouse.read(FACT_INTRADAY)
    symbols = warehouse.read(DIM_SYMBOL)
    return coverage.reconcile_days(bars, views.prices(warehouse), symbols)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days to backfill in each symbol's price history.

    Trading days come from the date dimension, and a null close counts as missing. Only gaps between
    two closes are listed; `symbol_freshness` covers trailing gaps.
    """
    warehouse = Warehouse(spark, data_dir)
    return coverage.missing_days(views.prices(warehouse), warehouse.read(DIM_DATE))


def missing_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill in each symbol's dividend history.

    A gap is reported if it is at least 1.5 times the symbol's median gap, which takes four payments
    to establish. `expected_date` is when the first missing payment was due.
    """
    return coverage.missing_payments(views.dividend_daily(Warehouse(spark, data_dir)))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each symbol lags the calendar, to decide which to backfill or stop polling.

    The status is 'current', 'behind', 'dormant' (20 or more trading days behind) or 'never_priced'.
    """
    warehouse = Warehouse(spark, data_dir)
    return coverage.compute_freshness(
        views.prices(warehouse), *map(warehouse.read, DIMENSIONS)
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale quotes: runs of five or more daily prices with the same close.

    A null close ends a run, but a missing day doesn't. The run's volume distinguishes a trading
    halt from a stale feed.
    """
    return coverage.find_stale_runs(views.prices(Warehouse(spark, data_dir)))


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the time that bars take to reach staging.

    Delays are in seconds from a bar's start. The maximum is exact, and the percentiles come from a
    sketch with a rank error of at most 0.01%.
    """
    return feed.compute_delay_percentiles(Warehouse(spark, data_dir).read(STG_INTRADAY))


def distinct_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars in the feed, per hour and per day.

    Row counts are exact. Distinct counts come from sketches with about 1% error, and are unaffected
    by redelivered rows.
    """
    return feed.estimate_coverage(Warehouse(spark, data_dir).read(STG_INTRADAY))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tick topic's valid, malformed and redelivered messages by partition and hour.

    Each message is counted once, as 'valid' or under the error for which the consumer rejects it.
    Its duplicates are counted as `redeliveries`.
    """
    return feed.summarize_topic_health(
        Warehouse(spark, data_dir).read(schemas.TICK_MESSAGES)
    )


def busiest_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 1% of a day's feed.

    Days are UTC arrival dates, and duplicates count. These symbols dominate the cost of a load.
    """
    return feed.find_busiest_symbols(Warehouse(spark, data_dir).read(STG_INTRADAY))
