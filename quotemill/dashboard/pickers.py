"""Options and defaults for the symbol and date pickers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.scan import chunk_evenly, prefix_scan, sum_before

DEFAULT_SYMBOL_COUNT = 3
LOOKBACK_DAYS = 180


def list_symbols(
    symbols: DataFrame, prices: DataFrame, default_count: int = DEFAULT_SYMBOL_COUNT
) -> DataFrame:
    """Rank symbols by name and flag those with prices, marking the first few as defaults."""
    has_prices = F.col("has_prices")
    flagged_symbols = _with_date_bounds(symbols, prices).selectExpr(
        "symbol", "min_date IS NOT NULL AS has_prices"
    )
    running_counts = prefix_scan(
        chunk_evenly(flagged_symbols, "symbol"),
        keys=[],
        order=["symbol"],
        earlier=sum_before(F.lit(1)),
        earlier_with_prices=sum_before(has_prices.cast("int")),
    )
    return running_counts.select(
        "symbol",
        (F.col("earlier") + 1).alias("list_position"),
        has_prices,
        (has_prices & (F.col("earlier_with_prices") < default_count)).alias(
            "is_default"
        ),
    ).orderBy("list_position")


def get_date_ranges(
    symbols: DataFrame,
    prices: DataFrame,
    today: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each symbol's date bounds and default range, plus the bounds across all symbols."""
    bounds = _with_date_bounds(symbols, prices)
    overall_bounds = bounds.select(
        F.struct(
            F.min("min_date").alias("overall_min_date"),
            F.max("max_date").alias("overall_max_date"),
        )
    )
    date_to = F.coalesce("max_date", F.lit(today))
    return bounds.withColumn("overall", overall_bounds.scalar()).select(
        "symbol",
        "min_date",
        "max_date",
        F.greatest("min_date", F.date_sub(date_to, lookback_days)).alias("date_from"),
        date_to.alias("date_to"),
        "overall.*",
    )


def _with_date_bounds(symbols: DataFrame, prices: DataFrame) -> DataFrame:
    bounds = prices.groupBy("symbol_id").agg(
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date")
    )
    return symbols.join(bounds, "symbol_id", "left")
