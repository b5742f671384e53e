"""Pre-load checks for staged rows that the loads would drop, reject or distort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.functions.symbols import normalize_symbol
from quotemill.loads.daily import DIVIDEND_LOAD, PRICE_LOAD, DailyLoadSpec
from quotemill.operators.skew import skew_semi_join
from quotemill.schemas import STG_DIVIDEND, STG_INTRADAY, STG_PRICE


def dropped_rows(
    prices: DataFrame,
    dividends: DataFrame,
    bars: DataFrame,
    symbols: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Count the staged rows that the dimension lookups would drop, by table, symbol and reason."""

    def select_lookup_keys(
        table_name: str, df: DataFrame, date_col: Column
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            "symbol",
            date_col.alias("date_value"),
        )

    staged = (
        select_lookup_keys(STG_PRICE.name, prices, F.col("date_value"))
        .union(select_lookup_keys(STG_DIVIDEND.name, dividends, F.col("ex_date")))
        .union(select_lookup_keys(STG_INTRADAY.name, bars, date_of("ts_utc")))
    )
    is_unknown_date = F.isnull("date_sk") & (F.col("table_name") != STG_INTRADAY.name)
    counts = (
        staged.join(F.broadcast(dates), "date_value", "left")
        .groupBy("table_name", "symbol", is_unknown_date.alias("lacks_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_value").alias("first_date"),
            F.max("date_value").alias("last_date"),
        )
    )
    normalized_symbols = symbols.select(
        normalize_symbol("symbol").alias("spelling")
    ).distinct()
    reason = (
        F.when(F.isnull("spelling"), "unknown_symbol")
        .when(F.isnull("symbol_id"), "misspelt_symbol")
        .when(F.col("lacks_date"), "unknown_date")
    )
    return (
        counts.join(symbols, "symbol", "left")
        .join(
            normalized_symbols, normalize_symbol("symbol") == F.col("spelling"), "left"
        )
        .filter(reason.isNotNull())
        .groupBy("table_name", "symbol", reason.alias("reason"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def find_duplicate_keys(
    prices: DataFrame, dividends: DataFrame, symbols: DataFrame, dates: DataFrame
) -> DataFrame:
    """Find duplicate keys that make a nightly run reject a batch, and flag exact duplicates.

    Prices extend the dimensions, so all of them count. Dividends count only if the dimension
    lookups would not drop them.
    """

    def count_duplicates(load_spec: DailyLoadSpec, df: DataFrame) -> DataFrame:
        key = "batch_id", "symbol", "date_value"
        return (
            df.withColumnRenamed(load_spec.staged_date, "date_value")
            .groupBy(*key, *load_spec.values)
            .count()
            .groupBy(F.lit(load_spec.fact.name).alias("target"), *key)
            .agg(
                F.sum("count").alias("copies"),
                (F.count("*") == 1).alias("are_identical"),
            )
            .filter("copies > 1")
        )

    dividend_duplicates = count_duplicates(DIVIDEND_LOAD, dividends)
    for column, dimension in [("symbol", symbols), ("date_value", dates)]:
        dividend_duplicates = skew_semi_join(
            dividend_duplicates,
            dimension.select(column).union(prices.select(column)),
            [column],
        )
    return count_duplicates(PRICE_LOAD, prices).unionByName(dividend_duplicates)


def measure_merge_distortion(bars: DataFrame) -> DataFrame:
    """Compare merging duplicate bars with keeping the latest record of each bar, per symbol."""
    volume = F.zeroifnull("volume")
    per_bar = bars.groupBy("symbol", "ts_utc").agg(
        (F.count("*") > 1).alias("is_repeated"),
        (~F.max("close").eqNullSafe(F.max_by("close", "seq"))).alias("has_wrong_close"),
        F.sum(volume).alias("merged_volume"),
        F.max_by(volume, "seq").alias("last_volume"),
    )
    return per_bar.groupBy("symbol").agg(
        F.count("*").alias("bar_count"),
        F.count_if("is_repeated").alias("repeated_bars"),
        F.count_if("has_wrong_close").alias("wrong_close_bars"),
        F.sum("merged_volume").alias("merged_volume"),
        F.sum("last_volume").alias("last_volume"),
        (F.sum("merged_volume") - F.sum("last_volume")).alias("excess_volume"),
    )
