"""Train, score and evaluate linear forecasts on features from a symbol's price history."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.models import store
from quotemill.operators.ranking import last_row_per_group
from quotemill.session import materialize
from quotemill.storage.warehouse import Warehouse

# Task completion order affects the last digits of floating-point sums, so round saved weights.
WEIGHT_DECIMALS = 6
SHRINKAGE = 1e-3

logger = logging.getLogger(__name__)


class ForecastTask(NamedTuple):
    """A forecasting task.

    `examples` builds rows with the `features` from prices. Once a row's outcome is observed, it
    also has a `label` and `known_on`, the date of the last price that the label depends on.
    `predict` maps the linear score to the `output` column, and `judge` computes evaluation metrics
    for scored rows with known outcomes.
    """

    name: str
    examples: Callable[[DataFrame], DataFrame]
    features: Sequence[str]
    output: str
    predict: Callable[[Column], Column]
    judge: Callable[[DataFrame], Mapping[str, Any]]


def train(
    warehouse: Warehouse, task: ForecastTask, examples: DataFrame, cutoff: date
) -> None:
    """Fit and save a least-squares model on the examples whose outcomes are known by `cutoff`.

    With no training data, all weights are 0, which reduces each forecast to a simple baseline.
    """
    vector = array_to_vector(F.array(*task.features)).alias("features")
    training_data = examples.filter(F.col("known_on") <= cutoff).select(vector, "label")
    params = [0.0] * (len(task.features) + 1)
    if not training_data.isEmpty():
        fitted = LinearRegression(solver="normal", regParam=SHRINKAGE).fit(
            training_data
        )
        params = [fitted.intercept, *fitted.coefficients]
    intercept, *weights = (round(float(param), WEIGHT_DECIMALS) for param in params)
    model = {
        "cutoff": cutoff.isoformat(),
        "intercept": intercept,
        "weights": dict(zip(task.features, weights, strict=True)),
    }
    store.save(warehouse, task.name, model)


def score(warehouse: Warehouse, task: ForecastTask, examples: DataFrame) -> DataFrame:
    """Add the saved model's prediction to labelled or unlabelled examples."""
    model = store.load(warehouse, task.name)
    terms = (weight * F.col(feature) for feature, weight in model["weights"].items())
    return examples.withColumn(
        task.output, task.predict(sum(terms, model["intercept"]))
    )


def outlook(warehouse: Warehouse, task: ForecastTask, prices: DataFrame) -> DataFrame:
    """Return the saved model's latest forecast for each symbol with enough history."""
    scored = score(warehouse, task, task.examples(prices))
    predictions = scored.select("symbol", "trade_date", task.output)
    return last_row_per_group(predictions, ["symbol"], "trade_date")


def backtest(
    warehouse: Warehouse, task: ForecastTask, prices: DataFrame, cutoff: date
) -> DataFrame:
    """Train up to `cutoff`, then score and return later examples and save their metrics."""
    examples = materialize(task.examples(prices).filter("known_on IS NOT NULL"))
    train(warehouse, task, examples, cutoff)
    scored = score(warehouse, task, examples.filter(F.col("trade_date") > cutoff))
    report = dict(task.judge(scored))
    store.save(warehouse, f"{task.name}_report", report)
    logger.info("%s after %s: %s", task.name, cutoff, report)
    return scored
