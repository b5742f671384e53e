"""Daily price and dividend pages. Inputs are already filtered to the user's selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import labels
from quotemill.functions.numbers import percent_change
from quotemill.operators.ranking import top_n_per_group
from quotemill.schemas import DAILY_VALUES

RECENT_QUOTES_LIMIT = 20


def price_history(prices: DataFrame) -> DataFrame:
    """Return quotes sorted by symbol, newest first."""
    quotes = prices.select("symbol", "trade_date", *DAILY_VALUES)
    return quotes.orderBy("symbol", F.desc("trade_date"))


def build_dividend_history(dividends: DataFrame) -> DataFrame:
    """Return dividends with their chart marker labels, sorted by symbol, newest first."""
    marker_label = labels.dividend_label(F.col("dividend")).alias("marker_label")
    payments = dividends.select("symbol", "ex_date", "dividend", marker_label)
    return payments.orderBy("symbol", F.desc("ex_date"))


def join_dividends_with_close(dividends: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join dividends to their ex-date close, sorted by symbol, newest first."""
    closes = prices.select("symbol_id", "date_sk", "close")
    return (
        dividends.join(closes, ["symbol_id", "date_sk"], "left")
        .select("symbol", "ex_date", "dividend", "close")
        .orderBy("symbol", F.desc("ex_date"))
    )


def compute_stacked_volumes(prices: DataFrame) -> DataFrame:
    """Return each row's volume (0 if null) and the total volume for its date.

    The totals have one row per day and are broadcast; a window would put a whole date in one task.
    """
    volumes = prices.select(
        "trade_date", "symbol", F.zeroifnull("volume").alias("volume")
    )
    daily_totals = volumes.groupBy("trade_date").agg(
        F.sum("volume").alias("date_volume")
    )
    return volumes.join(F.broadcast(daily_totals), "trade_date")


def get_latest_quotes(prices: DataFrame, limit: int = RECENT_QUOTES_LIMIT) -> DataFrame:
    """Return the latest `limit` quotes per symbol, ranked by `recency` (1 is the latest)."""
    latest = top_n_per_group(
        prices, ["symbol_id"], [F.desc("trade_date")], limit, "recency"
    )
    return latest.select("symbol", "trade_date", "recency", *DAILY_VALUES)


def latest_metrics(prices: DataFrame) -> DataFrame:
    """Return summary metrics and display labels for each symbol with at least two quotes."""
    last_close = F.col("last_close")
    prev_close = F.col("prev_close")
    return (
        top_n_per_group(prices, ["symbol_id"], [F.desc("trade_date")], 2, "recency")
        .groupBy("symbol_id", "symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.min_by("close", "recency").alias("last_close"),
            F.max_by("close", "recency").alias("prev_close"),
            F.min_by("volume", "recency").alias("last_volume"),
            F.count("*").alias("quotes"),
        )
        .filter("quotes = 2")
        .select(
            "symbol",
            "last_date",
            last_close,
            prev_close,
            (last_close - prev_close).alias("change_abs"),
            percent_change(last_close, prev_close).alias("change_pct"),
            "last_volume",
            labels.price_label(last_close).alias("close_label"),
            labels.volume_label(F.col("last_volume")).alias("volume_label"),
            labels.date_label(F.col("last_date")).alias("date_label"),
        )
    )


def with_change_labels(metrics: DataFrame) -> DataFrame:
    """Add signed price change labels to the output of `latest_metrics`."""
    return metrics.withColumns(
        {
            "change_label": labels.change_label(F.col("change_abs")),
            "change_pct_label": labels.percent_label(F.col("change_pct")),
        }
    )
