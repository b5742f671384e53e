"""Market factor estimation using the first principal component of returns.

There are far more symbols than dates, so tasks accumulate the date-by-date Gram matrix of returns,
whose size depends only on the number of dates. Projecting onto its leading eigenvector then gives
every symbol's loading in one pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.panel import MIN_RETURNS, in_slices, return_series, to_panel
from quotemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

LOADINGS_SCHEMA = (
    "symbol string, return_count bigint, loading double, explained_share double"
)


def compute_factor_loadings(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the first principal component's per-symbol loadings and explained variance ratio.

    Returns are standardised, with missing dates treated as 0. The loading vector has unit norm and
    a positive sum.
    """
    has_variance = F.array_max("log_return") > F.array_min("log_return")
    series = materialize(return_series(prices, min_returns).filter(has_variance))
    dates = series.select(F.explode("trade_date").alias("day"))
    epoch_days = np.sort(dates.agg(F.collect_set(F.unix_date("day"))).first()[0])
    if not epoch_days.size:
        return prices.sparkSession.createDataFrame([], LOADINGS_SCHEMA)

    gram_matrix, score_sums = _compute_moments_by_date(series, epoch_days)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    weights *= -1 if weights @ score_sums < 0 else 1
    explained_variance_ratio = eigenvalues[-1] / np.trace(gram_matrix)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            panel = to_panel(batch, epoch_days)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "return_count": np.count_nonzero(panel.present, axis=1),
                    "loading": panel.scores @ weights,
                    "explained_share": np.full(
                        batch.num_rows, explained_variance_ratio
                    ),
                }
            )

    return series.mapInArrow(project_batches, LOADINGS_SCHEMA)


def _compute_moments_by_date(
    series: DataFrame, epoch_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the date-by-date Gram matrix and per-date sums of the scores across all symbols."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((epoch_days.size + 1, epoch_days.size))
        for batch in in_slices(batches):
            scores = to_panel(batch, epoch_days).scores
            sums[:-1] += scores.T @ scores
            sums[-1] += scores.sum(axis=0)
        yield pa.record_batch({"line": np.arange(len(sums)), "sums": list(sums)})

    matrix_rows = (
        series.mapInArrow(compute_partial_sums, "line bigint, sums array<double>")
        .groupBy("line")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
        .toArrow()
        .sort_by("line")
    )
    sums = np.stack(matrix_rows["sums"].to_numpy())
    return sums[:-1], sums[-1]
