"""Approximate aggregations with fixed-size state, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_ERROR = 0.0001


def approximate_quantiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Return percentile columns (e.g. `p05`) from one sketch, with rank error up to `RANK_ERROR`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(value, probabilities, round(1 / RANK_ERROR))
    return [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
