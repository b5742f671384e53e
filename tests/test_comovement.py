"""Check correlation groups, approximate pairs and the market factor against brute-force results."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill import Warehouse
from quotemill.analytics import factor
from quotemill.marts.views import prices
from tests.support.build import days, write_closes, write_dimensions
from tests.support.compare import compute_log_returns, sorted_rows


def returns_to_closes(returns):
    return np.round(100 * np.exp(np.cumsum([0, *returns])), 6)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_factor_loadings_match_first_singular_vector(
    spark, request, like_a_cluster, tables
):
    data_dir = request.getfixturevalue(tables)
    returns = pd.DataFrame(compute_log_returns(data_dir))
    returns = returns.loc[:, (returns.count() >= 250) & (returns.std() > 0)].sort_index(
        axis=1
    )
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0)
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)

    actual_rows = sorted_rows(
        factor.compute_factor_loadings(prices(Warehouse(spark, data_dir)))
    )

    symbols, counts, loadings, variance_ratios = map(
        list, zip(*actual_rows, strict=True)
    )
    assert symbols == list(returns.columns) and counts == list(returns.count())
    assert loadings == pytest.approx(
        components[0] * np.sign(components[0].sum()), abs=1e-9
    )
    assert variance_ratios == pytest.approx(
        [singular_values[0] ** 2 / (singular_values**2).sum()] * len(actual_rows)
    )
