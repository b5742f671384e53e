"""Test the models on holdout data, against brute-force results, and on synthetic patterns."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse, schemas
from quotemill.defaults import TRAINING_CUTOFF
from quotemill.marts.views import prices
from quotemill.models import bad_ticks, clusters, forecasts, linear, queries, store
from quotemill.models.forecasts import ALL_FORECASTS
from tests.support import build
from tests.support.build import at, write, write_closes, write_dimensions
from tests.support.compare import (
    assert_tables_equal,
    compute_log_returns,
    collect_rows,
    run_sql,
    sorted_rows,
)

PRICE_JOIN_SQL = (
    "fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)"
)
WINDOW_SQL = "WINDOW w AS (PARTITION BY symbol ORDER BY date_value)"
HOLDOUT_SQL = f"{WINDOW_SQL} QUALIFY trade_date > DATE '{TRAINING_CUTOFF}'"
OUTCOMES = {
    queries.volatility_forecast: f"""
        SELECT symbol, date_value AS trade_date,
               sqrt(252) * stddev_samp(r) OVER (w ROWS 19 PRECEDING) AS past_vol,
               sqrt(252) * stddev_samp(r) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
                   AS future_vol
        FROM (SELECT *, ln(close / lag(close) OVER w) AS r FROM {PRICE_JOIN_SQL} WHERE close > 0 {WINDOW_SQL})
        {HOLDOUT_SQL} AND count(r) OVER (w ROWS BETWEEN 19 PRECEDING AND 20 FOLLOWING) = 40""",
    queries.return_direction_model: f"""
        SELECT symbol, date_value AS trade_date, lead(close) OVER w > close AS went_up
        FROM {PRICE_JOIN_SQL} WHERE close > 0
        {HOLDOUT_SQL} AND went_up IS NOT NULL AND row_number() OVER w > 1""",
    queries.volume_forecast: f"""
        SELECT symbol, date_value AS trade_date, volume, lead(volume) OVER w AS next_volume
        FROM {PRICE_JOIN_SQL} WHERE volume > 0
        {HOLDOUT_SQL} AND next_volume IS NOT NULL AND row_number() OVER w > 19""",
}


@pytest.fixture
def sample_prices(spark, sample_dir):
    return prices(Warehouse(spark, sample_dir))


@pytest.mark.parametrize("query", OUTCOMES)
def test_every_holdout_day_has_label_and_finite_forecast(spark, awkward_dir, query):
    actual = query(spark, awkward_dir).toArrow()
    assert_tables_equal(
        actual.select(actual.column_names[:-1]), run_sql(OUTCOMES[query], awkward_dir)
    )
    assert all(0 <= row[-1] < np.inf for row in collect_rows(actual))


def test_volatility_forecast_beats_trailing_20_day_baseline(warehouse, sample_prices):
    scored_df = linear.backtest(
        warehouse, forecasts.VOLATILITY, sample_prices, TRAINING_CUTOFF
    )
    pdf = scored_df.toArrow().to_pandas()
    mae, baseline_mae = (
        pdf[["predicted_vol", "past_vol"]].sub(pdf.future_vol, axis=0).abs().mean()
    )
    assert mae < 0.9 * baseline_mae
    report = {"rows": len(pdf), "mean_error": mae, "baseline_mean_error": baseline_mae}
    assert store.load(warehouse, "volatility_forecast_report") == pytest.approx(report)


def test_volume_forecast_beats_previous_day_baseline(warehouse, sample_prices):
    scored_df = linear.backtest(
        warehouse, forecasts.VOLUME, sample_prices, TRAINING_CUTOFF
    )
    logs = np.log(
        scored_df.select("predicted_volume", "volume", "next_volume")
        .toArrow()
        .to_pandas()
    )
    mae, baseline_mae = (
        (logs[c] - logs.next_volume).abs().mean() for c in logs.columns[:2]
    )
    assert mae < 0.95 * baseline_mae
    report = {"rows": len(logs), "mean_error": mae, "baseline_mean_error": baseline_mae}
    assert store.load(warehouse, "volume_forecast_report") == pytest.approx(report)


def test_direction_model_beats_random_baseline(warehouse, sample_prices):
    scored_df = linear.backtest(
        warehouse, forecasts.DIRECTION, sample_prices, TRAINING_CUTOFF
    )
    pdf = scored_df.toArrow().to_pandas()
    n_up = pdf.went_up.sum()
    n_down = (~pdf.went_up).sum()
    auc = (pdf.p_up.rank()[pdf.went_up].sum() - n_up * (n_up + 1) / 2) / (n_up * n_down)
    brier = ((pdf.p_up - pdf.went_up) ** 2).mean()
    assert auc > 0.55 and brier < 0.25
    report = {"rows": len(pdf), "area_under_roc": auc, "brier_score": brier}
    assert store.load(warehouse, "return_direction_report") == pytest.approx(
        report, abs=1e-4
    )


@pytest.mark.parametrize("forecast", ALL_FORECASTS, ids=lambda forecast: forecast.name)
def test_forecasts_have_no_lookahead_bias(warehouse, sample_prices, forecast):
    is_future = F.col("trade_date") > date(2025, 7, 2)
    factor = F.when(is_future, F.dayofmonth("trade_date")).otherwise(1)
    perturbed_df = sample_prices.withColumns(
        {c: F.col(c) * factor for c in ("close", "volume")}
    )
    before_df, after_df = (
        linear.backtest(warehouse, forecast, prices_df, TRAINING_CUTOFF)
        .where(~is_future)
        .select("symbol", "trade_date", forecast.output)
        for prices_df in (sample_prices, perturbed_df)
    )
    assert sorted_rows(before_df) == sorted_rows(after_df) != []


@pytest.mark.parametrize("forecast", ALL_FORECASTS, ids=lambda forecast: forecast.name)
@pytest.mark.parametrize("cutoff", [date(2023, 1, 1), date(2024, 3, 1)])
def test_forecasts_are_finite_with_empty_or_constant_training_data(
    warehouse, forecast, cutoff
):
    write_closes(warehouse, {"FLAT": [5] * 120})
    scored_df = linear.backtest(warehouse, forecast, prices(warehouse), cutoff)
    predictions = [
        value for (value,) in collect_rows(scored_df.select(forecast.output))
    ]
    assert predictions and all(0 <= value < np.inf for value in predictions)


def compute_garch_path(returns, alpha, beta):
    long_run_var = np.mean(returns**2)
    variance = long_run_var + 0 * alpha
    log_likelihood = 0
    for value in returns:
        log_likelihood -= 0.5 * (np.log(variance) + value**2 / variance)
        variance = (
            (1 - alpha - beta) * long_run_var + alpha * value**2 + beta * variance
        )
    return long_run_var, log_likelihood, np.sqrt(252 * variance)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_garch_fits_are_consistent_and_no_worse_than_grid_search(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    returns = {
        s: r.values
        for s, r in compute_log_returns(data_dir).items()
        if len(r) >= 250 and r.any()
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)])

    fits = sorted_rows(queries.garch_volatility_fit(spark, data_dir))

    assert [fit[:2] for fit in fits] == sorted(
        (symbol, len(r)) for symbol, r in returns.items()
    )
    for symbol, _, long_run_var, alpha, beta, log_likelihood, next_vol in fits:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        expected = compute_garch_path(returns[symbol], alpha, beta)
        assert (long_run_var, log_likelihood, next_vol) == pytest.approx(
            expected, rel=1e-9
        )
        assert (
            log_likelihood
            >= compute_garch_path(returns[symbol], *grid.T)[1].max() - 1e-6
        )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def test_clusters_match_brute_force_optimum(spark, awkward_dir):
    actual = queries.symbol_risk_clusters(spark, awkward_dir).toArrow().to_pandas()
    log_features = np.log(actual[["volatility", "mean_volume"]].to_numpy())
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assignments = itertools.product(range(4), repeat=len(points))

    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in assignments
    )

    assert within_cluster_sum_of_squares(
        points, actual.cluster_id.to_numpy()
    ) == pytest.approx(min_wcss)
    volatilities = {
        s: r.std() * 252**0.5
        for s, r in compute_log_returns(awkward_dir).items()
        if len(r) > 19
    }
    expected = {symbol: value for symbol, value in volatilities.items() if value}
    assert dict(zip(actual.symbol, actual.volatility, strict=True)) == pytest.approx(
        expected
    )


def test_clustering_many_symbols_is_deterministic_and_converges(
    spark, large_sample_dir
):
    runs = [queries.symbol_risk_clusters(spark, large_sample_dir) for _ in range(2)]
    first, second = map(sorted_rows, runs)
    assert first == second
    log_features = np.log([row[1:3] for row in first])
    labels = np.array([row[3] for row in first])
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert len(centroids) == 4 and (labels == nearest).all()


@pytest.mark.parametrize("highs", [[2], [2, 2, 3], [2, 2, 2.000001, 2.000002, 900]])
def test_identical_points_share_a_cluster_and_no_cluster_is_empty(warehouse, highs):
    write_closes(warehouse, {f"S{n}": [1, high] * 15 for n, high in enumerate(highs)})
    clusters_df = clusters.cluster_symbols(warehouse, prices(warehouse))
    assert [row[3] for row in sorted_rows(clusters_df)] == [
        sorted(set(highs)).index(h) for h in highs
    ]
    assert len(store.load(warehouse, clusters.MODEL)["centres"]) == len(set(highs))


def test_injected_errors_are_flagged_using_per_symbol_profiles(spark, warehouse):
    rng = np.random.default_rng(0)
    write_dimensions(warehouse, ["CALM", "WILD", "UNSEEN"], [])

    def generate_bars(sigma):
        price_path = 50 * np.exp(np.cumsum(rng.normal(0, sigma, 301)))
        for minute, pair in enumerate(itertools.pairwise(price_path.round(4))):
            ohlcv = pair[0], max(pair), min(pair), pair[1], int(rng.integers(500, 1500))
            yield {
                "ts_utc": at("14:30") + timedelta(minutes=minute)
            } | build.make_bar_values(*ohlcv)

    sigmas = {"CALM": 0.0003, "WILD": 0.02, "UNSEEN": 0.0003}
    history = [
        bar | {"symbol_id": n}
        for n in (1, 2)
        for bar in generate_bars([*sigmas.values()][n - 1])
    ]
    write(warehouse, schemas.FACT_INTRADAY, history)
    staged = [
        bar | {"symbol": symbol}
        for symbol, sigma in sigmas.items()
        for bar in generate_bars(sigma)
    ]

    # These errors are synthetic test data.
    injected_errors = {
        10: ("price_spike", {"close": 1.05}),
        20: ("level_jump", dict.fromkeys(schemas.OHLC, 10)),
        30: ("volume_spike", {"volume": 390}),
        40: ("impossible_value", {"close": -1}),
        310: ("price_spike", {"close": 10}),
        610: ("price_spike", {"low": 0.1}),
    }
    for seq, (_, factors) in injected_errors.items():
        staged[seq] |= {
            name: round(staged[seq][name] * f, 4) for name, f in factors.items()
        }
    staged[50] |= dict.fromkeys(schemas.OHLCV)
    staged_df = build.make_df(
        spark, schemas.STG_INTRADAY, [b | {"seq": n} for n, b in enumerate(staged)]
    )

    bad_ticks.fit_minute_profiles(warehouse)
    flagged = dict(
        collect_rows(
            bad_ticks.flag_bad_ticks(warehouse, staged_df).select("seq", "reason")
        )
    )

    assert flagged == {seq: reason for seq, (reason, _) in injected_errors.items()}


def test_isolated_bar_is_compared_with_previous_price_level(spark, warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    flat_bar = {"symbol_id": 1} | build.make_bar_values(100, 100, 100, 100, 10)
    minutes = [
        {"ts_utc": at("12:50") + timedelta(minutes=minute)} for minute in range(100)
    ]
    write(warehouse, schemas.FACT_INTRADAY, [flat_bar | minute for minute in minutes])
    # The prices 1,000 and 100 are synthetic errors.
    prices = {
        "14:30": 1000,
        "14:50": 101,
        "15:00": 300,
        "15:01": 301,
        "15:02": 302,
        "15:20": 100,
    }
    prices["23:00"] = 330
    staged = [
        build.make_staged_bar(price, time, (*[price] * 4, 10))
        for time, price in prices.items()
    ]

    bad_ticks.fit_minute_profiles(warehouse)
    flagged_df = bad_ticks.flag_bad_ticks(
        warehouse, build.make_df(spark, schemas.STG_INTRADAY, staged)
    )

    assert dict(collect_rows(flagged_df.select("seq", "reason"))) == {
        1000: "level_jump",
        100: "level_jump",
    }
