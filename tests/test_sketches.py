"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from quotemill.analytics.queries import return_quantiles_approx
from quotemill.quality import feed
from quotemill.quality.queries import distinct_bars_approx, feed_delay_percentiles
from tests.support.compare import (
    compute_log_returns,
    collect_rows,
    run_sql,
    sorted_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir"]
)


def assert_quantiles(actual, probabilities, values):
    values, count = sorted(values), len(values)
    assert actual == sorted(actual)
    for quantile, probability in zip(actual, probabilities, strict=True):
        lower_bound = values[max(math.floor((probability - 0.002) * count), 1) - 1]
        upper_bound = values[min(math.ceil((probability + 0.002) * count), count) - 1]
        assert lower_bound - 1e-9 <= quantile <= upper_bound + 1e-9


@parametrize_datasets
def test_return_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns_by_month = {}
    for returns in compute_log_returns(data_dir).values():
        for day, value in returns.items():
            returns_by_month.setdefault(day.replace(day=1), []).append(
                math.expm1(value)
            )

    actual = sorted_rows(return_quantiles_approx(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(
        (month, len(v)) for month, v in returns_by_month.items()
    )
    for month, _, *quantiles in actual:
        assert_quantiles(
            quantiles, [0.01, 0.05, 0.5, 0.95, 0.99], returns_by_month[month]
        )


@parametrize_datasets
def test_delay_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delays_sql = """SELECT date_trunc('hour', staged_at), list(epoch(staged_at - ts_utc))
                FROM stg_price_intraday GROUP BY ALL"""
    delays_by_hour = dict(collect_rows(run_sql(delays_sql, data_dir)))

    actual = sorted_rows(feed_delay_percentiles(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(
        (hour, len(v)) for hour, v in delays_by_hour.items()
    )
    for hour, _, max_delay, *quantiles in actual:
        assert max_delay == pytest.approx(max(delays_by_hour[hour]))
        assert_quantiles(quantiles, [0.5, 0.95, 0.99], delays_by_hour[hour])


@parametrize_datasets
def test_coverage_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = """SELECT period, date_trunc(period, ts_utc), count(*),
                       count(DISTINCT symbol), count(DISTINCT (symbol, ts_utc))
                FROM (SELECT *, unnest(['hour', 'day']) AS period FROM stg_price_intraday)
                GROUP BY ALL"""
    actual = sorted_rows(distinct_bars_approx(spark, data_dir))
    for estimate, exact in zip(
        actual, sorted_rows(run_sql(counts_sql, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    bars_df = spark.range(300_000).selectExpr(
        "string(id % 40000) AS symbol", "timestamp_seconds(id div 30) AS ts_utc"
    )
    redelivered_df = (
        bars_df.union(bars_df.filter("symbol < '2'")).orderBy(F.rand(1)).repartition(5)
    )
    expected_df, actual_df = (
        feed.estimate_coverage(df).drop("row_count") for df in (bars_df, redelivered_df)
    )
    assert sorted_rows(expected_df) == sorted_rows(actual_df)
