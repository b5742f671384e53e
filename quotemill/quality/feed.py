"""Intraday feed health metrics, computed from fixed-size, mergeable aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, floor_time
from quotemill.functions.sketches import approximate_quantiles
from quotemill.sources.messages import decode_messages

PERIOD_MINUTES = {"hour": 60, "day": 1440}
HEAVY_HITTER_SHARE = 0.01

# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% error above it.
SKETCH_BITS = 14


def compute_delay_percentiles(staged: DataFrame) -> DataFrame:
    """Compute percentiles of the delay from bar time to staging, in seconds, per arrival hour."""
    delay_seconds = (F.unix_micros("staged_at") - F.unix_micros("ts_utc")) / 1e6
    return staged.groupBy(floor_time("staged_at", 60).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.max(delay_seconds).alias("max_delay"),
        *approximate_quantiles(delay_seconds, [50, 95, 99]),
    )


def estimate_coverage(staged: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per hour and per day of event time.

    Daily sketches are unions of the hourly ones, so the feed is scanned once. Theta sketches retain
    the smallest hashes, so row order and duplicates don't affect the estimates.
    """
    hourly_sketches = staged.groupBy(floor_time("ts_utc", 60).alias("hour")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbol_count"),
        F.theta_sketch_agg(F.xxhash64("symbol", "ts_utc"), SKETCH_BITS).alias(
            "bar_count"
        ),
    )
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            floor_time("hour", minutes).alias("period_start"),
        )
        for name, minutes in PERIOD_MINUTES.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("symbol_count", "bar_count")
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def summarize_topic_health(messages: DataFrame) -> DataFrame:
    """Count messages and redeliveries by partition, hour and outcome ('valid' or an error type)."""
    deduplicated = messages.groupBy(
        "msg_partition", "msg_offset", "sent_at", "msg_value"
    ).count()
    return (
        decode_messages(deduplicated)
        .groupBy(
            "msg_partition",
            floor_time("sent_at", 60).alias("hour_start"),
            F.coalesce("fault", F.lit("valid")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
        )
    )


def missed_bars(polls: DataFrame) -> DataFrame:
    """Count distinct delivered and missed bars per symbol and UTC date.

    A bar is missed if it is never the last bar in a poll.
    """
    last_bar_ts = F.try_element_at("bars", F.lit(-1)).ts_utc.alias("newest")
    missed_ts = F.when(~F.col("was_last"), F.col("ts_utc"))
    return (
        polls.select("symbol", last_bar_ts, F.col("bars.ts_utc").alias("times"))
        .withColumn("ts_utc", F.explode("times"))
        .filter("ts_utc IS NOT NULL")
        .groupBy("symbol", "ts_utc")
        .agg(F.bool_or(F.expr("ts_utc <=> newest")).alias("was_last"))
        .groupBy("symbol", date_of("ts_utc").alias("bar_date"))
        .agg(
            F.count("*").alias("delivered_bars"),
            F.count(missed_ts).alias("missed_bars"),
            F.min(missed_ts).alias("first_missed"),
            F.max(missed_ts).alias("last_missed"),
        )
    )


def find_busiest_symbols(
    staged: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find symbols that account for at least `min_share` of the rows staged on a day.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch. The totals have
    one row per day, so they are broadcast.
    """
    counts = staged.groupBy(date_of("staged_at").alias("arrival_date"), "symbol").agg(
        F.count("*").alias("row_estimate")
    )
    totals = counts.groupBy("arrival_date").agg(F.sum("row_estimate").alias("day_rows"))
    return (
        counts.join(F.broadcast(totals), "arrival_date")
        .filter(F.col("row_estimate") / F.col("day_rows") >= min_share)
        .select("arrival_date", "symbol", "day_rows", "row_estimate")
    )
