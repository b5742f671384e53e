"""As-of and time-range joins that union and sort both sides to avoid pairwise row matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import shift_time
from quotemill.operators.scan import chunk_evenly, min_after, prefix_scan, sum_before
from quotemill.operators.skew import skew_join_aggregate, skew_semi_join


def asof_join(
    df: DataFrame, history: DataFrame, key: str, date_col: str, history_date_col: str
) -> DataFrame:
    """Left-join each row to the latest `history` row for its key dated strictly before `date_col`.

    `history` must have one row per key and date. The lookup runs on the distinct dates in `df`, so
    its window is bounded by the calendar regardless of how many rows a key has.
    """
    value_cols = [name for name in history.columns if name != key]
    lookup_keys = df.select(key, date_col).distinct()
    history_rows = history.select(
        key,
        F.col(history_date_col).alias(date_col),
        F.struct(*value_cols).alias("_known"),
    )
    window = Window.partitionBy(key).orderBy(date_col, F.col("_known").isNotNull())
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matches = (
        lookup_keys.unionByName(history_rows, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(running_window))
        .filter(F.col("_known").isNull())
        .select(key, date_col, "_latest.*")
    )
    return df.join(matches, [key, date_col], "left")


def count_events_in_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    minutes: int,
) -> DataFrame:
    """Count events with matching keys at most `minutes` before or after each probe row.

    Both sides need `time_col`, and events need a `weight`. Adds `match_count`, the total weight in
    range, and `first_match`, the earliest event time in range. The count is the difference between
    prefix sums at the range bounds, so the cost per key scales with probes plus events rather than
    their product.
    """
    start_kind, event_kind, end_kind = 0, 1, 2
    bounds = F.array(
        F.struct(
            shift_time(time_col, -minutes).alias("_at"),
            F.lit(start_kind).alias("_kind"),
        ),
        F.struct(
            shift_time(time_col, minutes).alias("_at"), F.lit(end_kind).alias("_kind")
        ),
    )
    ranges = probes.select(*keys, time_col).distinct()
    relevant = skew_semi_join(events, ranges, keys)
    timeline = ranges.select("*", F.inline(bounds)).unionByName(
        relevant.select(
            *keys,
            F.col(time_col).alias("_at"),
            F.lit(event_kind).alias("_kind"),
            "weight"
        ),
        allowMissingColumns=True,
    )
    kind = F.col("_kind")
    scanned = prefix_scan(
        chunk_evenly(timeline, *keys, "_at", "_kind"),
        keys,
        ["_at", "_kind"],
        _passed=sum_before(F.col("weight")),
        _next=min_after(F.when(kind == event_kind, F.col("_at"))),
    )
    match_count = F.max("_passed") - F.min("_passed")
    matches = (
        scanned.filter(kind != event_kind)
        .groupBy(*keys, time_col)
        .agg(
            match_count.alias("match_count"),
            F.when(match_count > 0, F.min("_next")).alias("first_match"),
        )
    )
    return skew_join_aggregate(probes, matches, [*keys, time_col])
