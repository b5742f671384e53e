"""Forecasts of a symbol's volatility, direction and volume.

Features have no look-ahead. They are normalised to each symbol's baseline so that one model serves
all symbols, and clipped to limit the influence of a bad close or a stock split.
"""

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import ANNUALIZATION_FACTOR
from quotemill.models.linear import ForecastTask
from quotemill.operators.series import (
    by_symbol,
    moving_mean,
    with_moving_totals,
    with_returns,
)

HORIZON_DAYS = 20
VOLATILITY_SPANS = (5, 20, 250)
VOLUME_SPANS = (1, 5, 60)
BASELINE_DAYS = 60

MAX_ABS_RETURN = 0.15
MAX_SURPRISE = 0.7
VOLATILITY_FLOOR = 0.01
# Annualised ratio of a normal variable's standard deviation to its mean absolute value.
ABS_RETURN_TO_VOLATILITY = math.sqrt(math.pi / 2) * ANNUALIZATION_FACTOR
PROBABILITY_STEPS = 10_000


def volatility_examples(prices: DataFrame) -> DataFrame:
    """Build trailing volatility features and a 20-day forward label, relative to the baseline."""
    returns = with_returns(prices).withColumn("move", _clipped_abs_return())

    def log_vol(days: int) -> Column:
        return F.ln(ABS_RETURN_TO_VOLATILITY * moving_mean(days) + VOLATILITY_FLOOR)

    log_vol_ratio = F.ln(F.col("future_vol") + VOLATILITY_FLOOR) - F.col("usual")
    return (
        with_moving_totals(returns, "move", [*VOLATILITY_SPANS, BASELINE_DAYS])
        .withColumn(
            "past_vol",
            ANNUALIZATION_FACTOR
            * F.stddev_samp("log_return").over(_trailing_window(HORIZON_DAYS)),
        )
        .filter(F.col(f"count_{BASELINE_DAYS}") >= HORIZON_DAYS)
        .select(
            "symbol",
            "trade_date",
            "past_vol",
            _lead("past_vol", HORIZON_DAYS).alias("future_vol"),
            _lead("trade_date", HORIZON_DAYS).alias("known_on"),
            log_vol(BASELINE_DAYS).alias("usual"),
            *[
                (log_vol(days) - log_vol(BASELINE_DAYS)).alias(f"last_{days}")
                for days in VOLATILITY_SPANS
            ],
        )
        .withColumn("label", _clip(log_vol_ratio, MAX_SURPRISE))
    )


def direction_examples(prices: DataFrame) -> DataFrame:
    """Build last-return, moving-average gap and staleness features, labelled by next-day direction.

    Least squares on +/-2 labels equals logistic regression's first Newton step from even odds. The
    true odds are so close to even that further iterations would barely change the weights.
    """
    return_scale = (
        F.avg(_clipped_abs_return()).over(_trailing_window(HORIZON_DAYS))
        + VOLATILITY_FLOOR / ABS_RETURN_TO_VOLATILITY
    )
    close = F.col("close").cast("double")
    sma_gap = F.ln(
        close / F.avg(close).over(_trailing_window(HORIZON_DAYS))
    ) / math.sqrt(HORIZON_DAYS)
    unchanged = (F.col("log_return") == 0).cast("double")
    return (
        with_returns(prices)
        .select(
            "symbol",
            "trade_date",
            (_lead("close") > F.col("close")).alias("went_up"),
            _lead("trade_date").alias("known_on"),
            _clip(F.col("log_return") / return_scale, 3).alias("last_return"),
            _clip(sma_gap / return_scale, 3).alias("gap_to_average"),
            unchanged.alias("unchanged"),
            F.avg(unchanged)
            .over(_trailing_window(HORIZON_DAYS))
            .alias("share_unchanged"),
        )
        .withColumn("label", F.when(F.col("went_up"), 2.0).otherwise(-2.0))
    )


def volume_examples(prices: DataFrame) -> DataFrame:
    """Build trailing volume features, labelled with the next positive volume.

    Features and label are log volumes relative to their 20-day moving average.
    """
    traded = prices.filter("volume > 0").withColumn("log_volume", F.ln("volume"))
    baseline = moving_mean(HORIZON_DAYS)
    return (
        with_moving_totals(traded, "log_volume", [*VOLUME_SPANS, HORIZON_DAYS])
        .filter(F.col(f"count_{HORIZON_DAYS}") == HORIZON_DAYS)
        .select(
            "symbol",
            "trade_date",
            "volume",
            _lead("volume").alias("next_volume"),
            _lead("trade_date").alias("known_on"),
            baseline.alias("usual"),
            *[
                (moving_mean(days) - baseline).alias(f"last_{days}")
                for days in VOLUME_SPANS
            ],
        )
        .withColumn("label", F.ln("next_volume") - F.col("usual"))
    )


def volatility_errors(scored: DataFrame) -> dict[str, Any]:
    """Return the MAE of the model and of a naive forecast of the trailing 20-day volatility."""
    return _compute_mean_errors(
        scored, "predicted_vol - future_vol", "past_vol - future_vol"
    )


def volume_errors(scored: DataFrame) -> dict[str, Any]:
    """Return the log-scale MAE of the model and of a naive forecast repeating today's volume."""
    return _compute_mean_errors(
        scored, "ln(predicted_volume / next_volume)", "ln(volume / next_volume)"
    )


def direction_quality(scored: DataFrame) -> dict[str, Any]:
    """Return the Brier score, and the ROC AUC computed over finely binned probabilities."""
    label = F.col("went_up").cast("double")
    bins = scored.groupBy(F.floor(F.col("p_up") * PROBABILITY_STEPS).alias("step")).agg(
        F.sum(label).alias("ups"),
        F.sum(1 - label).alias("downs"),
        F.sum((F.col("p_up") - label) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("downs").over(Window.orderBy("step")) - F.col("downs") / 2
    metrics = bins.withColumn("beaten", negatives_below).selectExpr(
        "bigint(zeroifnull(sum(ups + downs))) AS rows",
        "try_divide(sum(ups * beaten), sum(ups) * sum(downs)) AS area_under_roc",
        "sum(squared_error) / sum(ups + downs) AS brier_score",
    )
    return metrics.first().asDict()


def _compute_mean_errors(
    scored: DataFrame, error: str, baseline_error: str
) -> dict[str, Any]:
    metrics = scored.selectExpr(
        "count(*) AS rows",
        f"avg(abs({error})) AS mean_error",
        f"avg(abs({baseline_error})) AS baseline_mean_error",
    )
    return metrics.first().asDict()


def _clipped_abs_return() -> Column:
    return F.least(F.abs("log_return"), F.lit(MAX_ABS_RETURN))


def _trailing_window(days: int) -> WindowSpec:
    return by_symbol().rowsBetween(1 - days, 0)


def _lead(column: str, days: int = 1) -> Column:
    return F.lead(column, days).over(by_symbol())


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


VOLATILITY = ForecastTask(
    name="volatility_forecast",
    examples=volatility_examples,
    features=[f"last_{days}" for days in VOLATILITY_SPANS],
    output="predicted_vol",
    predict=lambda score: F.greatest(
        F.exp(F.col("usual") + score) - VOLATILITY_FLOOR, F.lit(0.0)
    ),
    judge=volatility_errors,
)

DIRECTION = ForecastTask(
    name="return_direction",
    examples=direction_examples,
    features=["last_return", "gap_to_average", "unchanged", "share_unchanged"],
    output="p_up",
    predict=lambda score: 1 / (1 + F.exp(-score)),
    judge=direction_quality,
)

VOLUME = ForecastTask(
    name="volume_forecast",
    examples=volume_examples,
    features=[f"last_{days}" for days in VOLUME_SPANS],
    output="predicted_volume",
    predict=lambda score: F.exp(F.col("usual") + score),
    judge=volume_errors,
)

ALL_FORECASTS = (VOLATILITY, DIRECTION, VOLUME)
