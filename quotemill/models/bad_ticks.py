"""Detect likely vendor errors in staged bars using a per-symbol baseline of minute bars.

Baselines use quantiles, so they are robust to errors in the stored bars. All steps are
aggregations and joins on bounded summaries, so no symbol's bars are sorted in a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time
from quotemill.operators.ranking import approx_median
from quotemill.operators.skew import skew_join_aggregate
from quotemill.schemas import DIM_SYMBOL, FACT_INTRADAY, OHLC
from quotemill.session import materialize_with_aggregate
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

BUCKET_MINUTES = 15
# Relative error bound on a time bucket's approximate median price.
MEDIAN_BIN_WIDTH = 0.005
# With fewer bars than this, a bucket's median is not robust to a single outlier.
MIN_BUCKET_BARS = 3
PROFILE_QUANTILE = 0.9
SKETCH_ACCURACY = 200
# Weight of the prior (the median range across symbols), as an equivalent number of bars.
PRIOR_BARS = 10

# Even for low-volatility symbols, the baseline range is at least this price fraction and one tick.
MIN_RANGE = 0.002
TICK_SIZE = 0.0001

# Anomaly thresholds, as multiples of the baseline range and volume.
RANGE_LIMIT = 12
LEVEL_LIMIT = 25
VOLUME_LIMIT = 40
# Cap on the drift allowed from the last known price level, as a ratio, regardless of its age.
MAX_DRIFT = 3

MINUTE_PROFILES = TableSpec(
    "minute_profiles",
    {
        "symbol": "string",
        "bars": "bigint",
        "lively_range": "double",
        "lively_volume": "bigint",
        "last_level": "struct<neighbourhood: timestamp, middle: double>",
    },
    key=("symbol",),
)


def fit_minute_profiles(warehouse: Warehouse) -> None:
    """Store each known symbol's 90th-percentile bar range and volume, and its last price level.

    For symbols with few bars, the range is shrunk towards the median across symbols. Volume is not
    shrunk because it varies too much between symbols.
    """
    volume = F.when(F.col("volume") > 0, F.col("volume"))
    stats, prior_range = materialize_with_aggregate(
        warehouse.read(FACT_INTRADAY)
        .groupBy("symbol_id")
        .agg(
            F.count("*").alias("bars"),
            _quantile(_log_range(), PROFILE_QUANTILE).alias("lively_range"),
            _quantile(volume, PROFILE_QUANTILE).alias("lively_volume"),
        ),
        F.zeroifnull(_quantile("lively_range", 0.5)),
    )
    bar_count = F.zeroifnull("bars")
    deviation = F.zeroifnull(F.col("lively_range") - prior_range)
    estimates = {
        "bars": bar_count,
        "lively_range": prior_range + deviation * bar_count / (bar_count + PRIOR_BARS),
        "lively_volume": F.when(bar_count >= PRIOR_BARS, F.col("lively_volume")),
    }
    profiles = (
        warehouse.read(DIM_SYMBOL)
        .join(stats, "symbol_id", "left")
        .withColumns(estimates)
    )
    levels = _compute_median_prices(warehouse.read(FACT_INTRADAY), "symbol_id").groupBy(
        "symbol_id"
    )
    last_level = F.max_by(
        _price_level_struct(),
        F.struct(F.col("value_count") >= MIN_BUCKET_BARS, "neighbourhood"),
    )
    levels = levels.agg(last_level.alias("last_level"))
    warehouse.table(MINUTE_PROFILES).replace(profiles.join(levels, "symbol_id", "left"))


def flag_bad_ticks(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the staged bars of known symbols that are anomalous under the stored profiles.

    `reason` is the first matching rule:

    - 'impossible_value': a non-positive price, a high below the low, or a negative volume.
    - 'price_spike': the price range within the bar is too wide.
    - 'level_jump': the price is far from `expected_price`, the median of its time bucket. Sparse
      buckets fall back to the last staged or stored level, with a tolerance that grows with age.
    - 'volume_spike': the volume is far above the symbol's baseline.

    For the last three, `severity` is the observed value divided by the symbol's threshold.
    """
    output_cols = ["seq", "symbol", "ts_utc", "close", "volume"]
    join_keys = ["symbol", "neighbourhood"]
    bars = staged.select(
        *output_cols,
        floor_time("ts_utc", BUCKET_MINUTES).alias("neighbourhood"),
        _middle_price().alias("middle"),
        _log_range().alias("log_range"),
        ((F.least(*OHLC) <= 0) | F.expr("high < low OR volume < 0")).alias(
            "is_impossible"
        ),
    )
    normal_range = F.greatest(
        "lively_range", F.lit(MIN_RANGE), TICK_SIZE / F.col("expected_price")
    )
    profiles = warehouse.read(MINUTE_PROFILES)
    profiled = bars.join(profiles.drop("last_level"), "symbol")
    return (
        skew_join_aggregate(
            profiled, _estimate_expected_prices(staged, profiles), join_keys, "left"
        )
        .withColumn("normal_range", normal_range)
        .withColumns(_build_anomaly_columns())
        .filter("reason IS NOT NULL")
        .select(*output_cols, "expected_price", "reason", "severity")
    )


def _compute_median_prices(bars: DataFrame, symbol_col: str) -> DataFrame:
    """Return the approximate median `middle` price and `value_count` per symbol and time bucket."""
    bucket = floor_time("ts_utc", BUCKET_MINUTES).alias("neighbourhood")
    prices = bars.select(symbol_col, bucket, _middle_price().alias("middle"))
    return approx_median(
        prices, [symbol_col, "neighbourhood"], "middle", MEDIAN_BIN_WIDTH
    )


def _price_level_struct() -> Column:
    return F.struct("neighbourhood", "middle")


def _estimate_expected_prices(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each time bucket's `expected_price` and the `age` of that estimate in buckets."""
    window = Window.partitionBy("symbol").orderBy("neighbourhood")
    last_reliable = F.max(
        F.when(F.col("value_count") >= MIN_BUCKET_BARS, _price_level_struct())
    ).over(window)
    levels = _compute_median_prices(staged, "symbol").join(
        profiles.select("symbol", "last_level"), "symbol"
    )
    age_seconds = F.abs(
        F.unix_seconds("neighbourhood") - F.unix_seconds("level.neighbourhood")
    )
    return levels.withColumn(
        "level", F.coalesce(last_reliable, "last_level", _price_level_struct())
    ).select(
        "symbol",
        "neighbourhood",
        F.col("level.middle").alias("expected_price"),
        (age_seconds / (60 * BUCKET_MINUTES)).alias("age"),
    )


def _build_anomaly_columns() -> dict[str, Column]:
    normal_range = F.col("normal_range")
    jump = F.expr("abs(ln(middle / expected_price))")
    jump_limit = LEVEL_LIMIT * normal_range
    drift_limit = F.least(jump_limit * F.sqrt("age"), F.lit(math.log(MAX_DRIFT)))
    severities = {
        "price_spike": F.col("log_range") / (RANGE_LIMIT * normal_range),
        "level_jump": jump / F.greatest(jump_limit, drift_limit),
        "volume_spike": F.col("volume") / F.col("lively_volume") / VOLUME_LIMIT,
    }
    reason = F.when(F.col("is_impossible"), "impossible_value")
    severity = F.when(F.col("is_impossible"), None)
    for name, ratio in severities.items():
        reason = reason.when(ratio > 1, name)
        severity = severity.when(ratio > 1, ratio)
    return {"reason": reason, "severity": severity}


def _quantile(column: Column | str, probability: float) -> Column:
    return F.percentile_approx(column, probability, SKETCH_ACCURACY)


def _log_range() -> Column:
    highest = F.greatest(*OHLC).cast("double")
    lowest = F.least(*OHLC).cast("double")
    return F.when(lowest > 0, F.ln(highest / lowest))


def _middle_price() -> Column:
    """Return one of the two middle OHLC prices, robust to one outlier; null unless positive."""
    middle = F.least(F.greatest("open", "low"), F.greatest("close", "high")).cast(
        "double"
    )
    return F.when(middle > 0, middle)
