"""Completeness and consistency checks for stored prices, dividends and bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, floor_time
from quotemill.marts.views import with_symbol
from quotemill.operators.bars import CANDLE_MINUTES
from quotemill.operators.series import by_symbol, cumulative_window

STALE_DAYS = 5
DORMANT_DAYS = 20
MIN_GAPS_FOR_CADENCE = 3


def missing_days(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive non-null closes of each symbol."""
    return (
        prices.filter("close IS NOT NULL")
        .join(_index_trading_days(dates), "date_sk")
        .select(
            "symbol",
            F.lag("day_after").over(by_symbol()).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(by_symbol()) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def missing_payments(
    dividends: DataFrame, min_gaps: int = MIN_GAPS_FOR_CADENCE
) -> DataFrame:
    """Find gaps between dividends where the symbol's usual cadence implies missing payments.

    The cadence is the median gap, which is robust to a few missing or special dividends. A symbol
    has at most one dividend per day, which bounds the size of each window partition.
    """
    symbol_window = Window.partitionBy("symbol_id")
    return (
        dividends.filter("dividend > 0")
        .withColumn(
            "prev_ex_date", F.lag("ex_date").over(symbol_window.orderBy("ex_date"))
        )
        .withColumn("gap", F.datediff("ex_date", "prev_ex_date"))
        .withColumn("usual_days", F.median("gap").over(symbol_window).cast("int"))
        .withColumn("gaps", F.count("gap").over(symbol_window))
        .filter(F.col("gaps") >= min_gaps)
        .selectExpr(
            "symbol",
            "prev_ex_date",
            "ex_date AS next_ex_date",
            "usual_days",
            "int(round(gap / usual_days)) - 1 AS missing_payments",
            "date_add(prev_ex_date, usual_days) AS expected_date",
        )
        .filter("missing_payments > 0")
    )


def compute_freshness(
    prices: DataFrame,
    symbols: DataFrame,
    dates: DataFrame,
    dormant_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Count the trading days since each symbol's last close and assign a freshness `status`."""
    last_closes = (
        prices.filter("close IS NOT NULL")
        .groupBy("symbol_id")
        .agg(F.max("trade_date").alias("last_date"))
        .join(_index_trading_days(dates), F.col("last_date") == F.col("date_value"))
    )
    days_behind = F.col("later_days")
    status = (
        F.when(days_behind.isNull(), "never_priced")
        .when(days_behind == 0, "current")
        .when(days_behind < dormant_days, "behind")
        .otherwise("dormant")
    )
    return symbols.join(last_closes, "symbol_id", "left").select(
        "symbol", "last_date", days_behind.alias("days_behind"), status.alias("status")
    )


def find_stale_runs(prices: DataFrame, min_days: int = STALE_DAYS) -> DataFrame:
    """Find runs of at least `min_days` consecutive prices with an unchanged close, per symbol."""
    is_unchanged = F.coalesce(
        F.col("close") == F.lag("close").over(by_symbol()), F.lit(False)
    )
    return (
        prices.withColumn("starts_run", ~is_unchanged)
        .withColumn(
            "run_no", F.sum(F.col("starts_run").cast("int")).over(cumulative_window())
        )
        .filter("close IS NOT NULL")
        .groupBy("symbol_id", "symbol", "run_no", "close")
        .agg(
            F.min("trade_date").alias("run_start"),
            F.max("trade_date").alias("run_end"),
            F.count("*").alias("day_count"),
            F.sum(F.zeroifnull("volume")).alias("volume"),
        )
        .filter(F.col("day_count") >= min_days)
        .select("symbol", "run_start", "run_end", "close", "day_count", "volume")
    )


def find_missing_calendar_days(
    staged: DataFrame, bars: DataFrame, symbols: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count symbols, bars and candles the mart omits, per day missing from the date dimension."""
    calendar = F.broadcast(dates.selectExpr("date_value AS bar_date"))

    def find_unmatched_bars(df: DataFrame, join_key: str) -> DataFrame:
        dated = df.select(join_key, "ts_utc", date_of("ts_utc").alias("bar_date"))
        unmatched = dated.join(calendar, "bar_date", "left_anti").distinct()
        return unmatched.join(symbols, join_key).select(
            "bar_date", "symbol_id", "ts_utc"
        )

    return (
        find_unmatched_bars(staged, "symbol")
        .union(find_unmatched_bars(bars, "symbol_id"))
        .groupBy("bar_date")
        .agg(
            F.count_distinct("symbol_id").alias("symbol_count"),
            F.count_distinct("symbol_id", "ts_utc").alias("bar_count"),
            F.count_distinct("symbol_id", floor_time("ts_utc", CANDLE_MINUTES)).alias(
                "candle_count"
            ),
        )
    )


def reconcile_days(bars: DataFrame, prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Reconcile bars with end-of-day prices per symbol and UTC date, and assign a `status`."""
    bar_aggregates = bars.groupBy(
        "symbol_id", date_of("ts_utc").alias("trade_date")
    ).agg(
        F.count("*").alias("bar_count"),
        F.max("high").alias("bar_high"),
        F.min("low").alias("bar_low"),
        F.sum("volume").alias("bar_volume"),
    )
    daily_prices = prices.selectExpr(
        "symbol_id",
        "trade_date",
        "date_sk",
        "high AS daily_high",
        "low AS daily_low",
        "volume AS daily_volume",
    )
    status = (
        F.when(F.isnull("date_sk"), "no_daily_price")
        .when(F.expr("bar_high > daily_high OR bar_low < daily_low"), "outside_range")
        .when(F.expr("bar_volume > daily_volume"), "excess_volume")
        .otherwise("ok")
    )
    reconciled = bar_aggregates.join(
        daily_prices, ["symbol_id", "trade_date"], "left"
    ).withColumn("status", status)
    return with_symbol(reconciled.drop("date_sk"), symbols)


def _index_trading_days(dates: DataFrame) -> DataFrame:
    """Add each date's position and adjacent trading days, and broadcast the result.

    The windows run in a single partition, which is acceptable with one row per day.
    """
    date_window = Window.orderBy("date_value")
    day_no = F.row_number().over(date_window).cast("bigint")
    index_columns = {
        "day_no": day_no,
        "later_days": F.count("*").over(Window.partitionBy()) - day_no,
        "day_before": F.lag("date_value").over(date_window),
        "day_after": F.lead("date_value").over(date_window),
    }
    return F.broadcast(dates.withColumns(index_columns))
