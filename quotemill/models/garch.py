"""Per-symbol GARCH(1,1) with variance targeting: long-run variance is the mean squared return.

Symbols are fitted independently, so Spark distributes them across tasks. The likelihood can have
several local maxima, so each fit runs a full grid search and then refines the best point.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.panel import MIN_RETURNS, in_slices, return_series
from quotemill.functions.numbers import ANNUALIZATION_FACTOR
from quotemill.session import register_pickle_by_value
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

register_pickle_by_value(__name__)

GRID_STEP = 0.05
MAX_PERSISTENCE = 0.999
REFINEMENTS = 6
SYMBOLS_PER_BATCH = 64

GARCH_FITS = TableSpec(
    "garch_fits",
    {
        "symbol": "string",
        "return_count": "bigint",
        "long_run_variance": "double",
        "alpha": "double",
        "beta": "double",
        "log_likelihood": "double",
        "next_vol": "double",
    },
    key=("symbol",),
)


def fit_garch(
    warehouse: Warehouse, prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit every symbol with enough returns that aren't all 0, and store and return the fits."""
    series = return_series(prices, min_returns).filter(
        F.exists("log_return", lambda r: r != 0)
    )
    table = warehouse.table(GARCH_FITS)
    table.replace(series.mapInArrow(_fit_batches, GARCH_FITS.ddl))
    return table.read()


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_fit, in_slices(batches, SYMBOLS_PER_BATCH))


def _fit(series: pa.RecordBatch) -> pa.RecordBatch:
    squared_returns = [
        returns.values.to_numpy() ** 2 for returns in series["log_return"]
    ]
    counts = np.array([len(values) for values in squared_returns])
    long_run_variance = np.array([values.mean() for values in squared_returns])
    # Left-pad shorter series with ones: in long-run variance units, this keeps the variance at 1.
    shocks = np.ones((counts.max(), len(squared_returns)))
    for column, values in enumerate(squared_returns):
        shocks[-len(values) :, column] = values / long_run_variance[column]

    levels = np.arange(0, 1, GRID_STEP)
    grid = np.array(
        [pair for pair in product(levels, levels) if sum(pair) <= MAX_PERSISTENCE]
    )
    best, cost, variance = _select_best_params(
        shocks, np.tile(grid, (len(squared_returns), 1, 1))
    )
    offsets = np.array(list(product((0, -1, 1), repeat=2)))
    for refinement in range(1, REFINEMENTS + 1):
        candidates = best[:, None] + offsets * GRID_STEP / 2**refinement
        feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= MAX_PERSISTENCE
        )
        best, cost, variance = _select_best_params(
            shocks, np.where(feasible[..., None], candidates, best[:, None])
        )

    padding = len(shocks) - counts
    return pa.record_batch(
        {
            "symbol": series["symbol"],
            "return_count": counts,
            "long_run_variance": long_run_variance,
            "alpha": best[:, 0],
            "beta": best[:, 1],
            "log_likelihood": -0.5
            * (cost - padding + counts * np.log(long_run_variance)),
            "next_vol": ANNUALIZATION_FACTOR * np.sqrt(variance * long_run_variance),
        }
    )


def _select_best_params(
    shocks: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's maximum-likelihood (alpha, beta), its cost and next-step variance."""
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    cost = np.zeros_like(alpha)
    for shock in shocks[..., None]:
        cost += np.log(variance) + shock / variance
        variance = omega + alpha * shock + beta * variance
    best_indices = np.arange(len(cost)), cost.argmin(axis=1)
    return candidates[best_indices], cost[best_indices], variance[best_indices]
