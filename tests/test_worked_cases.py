"""Test analytics queries on small, hand-calculated cases with ties and missing values."""

from datetime import date

import numpy as np
import pytest

from quotemill import schemas
from quotemill.queries import QUERIES
from tests.support import build
from tests.support.build import (
    at,
    days,
    to_date_key,
    write,
    write_closes,
    write_dimensions,
)
from tests.support.compare import sorted_rows

DATES = days(30)


@pytest.fixture
def answer(spark, warehouse):
    return lambda name: sorted_rows(QUERIES[name](spark, warehouse.root.path))


def approx_row(*values):
    return tuple(
        pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in values
    )


def write_dividends(warehouse, *payments):
    rows = [
        {
            "symbol_id": symbol_id,
            "date_sk": to_date_key(DATES[day]),
            "ex_date": DATES[day],
            "dividend": amount,
        }
        for symbol_id, day, amount in payments
    ]
    write(warehouse, schemas.FACT_DIVIDEND, rows)


def test_max_drawdown_uses_earliest_peak_and_trough_on_ties(warehouse, answer):
    closes = {
        "AAA": [8, 10, 10, None, 5, 0, 5, 10, 12, 6],
        "DOWN": [4, 3],
        "UP": [1, 1, 2],
    }
    write_closes(warehouse, closes | {"NONE": [None, 0]})
    assert answer("max_drawdown") == [
        ("AAA", -0.5, DATES[1], DATES[4], DATES[7]),
        ("DOWN", -0.25, DATES[0], DATES[1], None),
        ("UP", 0, None, None, None),
    ]


def test_beta_equals_market_return_multiplier(warehouse, answer):
    price_pairs = {"AAA": [1, 8], "AGAINST": [2, 1], "BBB": [1, 4], "FLAT": [1, 1]}
    closes = {
        symbol: [None, 0, *np.tile(pair, 31)[:61]]
        for symbol, pair in price_pairs.items()
    }
    write_closes(warehouse, closes | {"SHORT": [None, None, *[1, 2] * 30]})
    assert answer("market_beta") == [
        approx_row("AAA", 60, 3.0, 0.0, 1.0),
        approx_row("AGAINST", 60, -1.0, 0.0, -1.0),
        approx_row("BBB", 60, 2.0, 0.0, 1.0),
        approx_row("FLAT", 60, 0.0, 0.0, None),
    ]


def test_momentum_breaks_ties_by_id_and_excludes_symbols_missing_a_month(
    warehouse, answer
):
    dates = [date(2024, 1, 31), date(2024, 7, 30), date(2024, 7, 31), date(2024, 8, 30)]
    closes = [
        [10, 1, 20, 30],
        [10, 20, None, 10],
        [10, 1, 5, 5],
        [None, 1, 1, 1],
        [1, 1, 1, 0],
    ]
    write_dimensions(warehouse, "EDCBA", dates)
    prices = [
        build.make_fact_price(symbol_id, *price)
        for symbol_id, symbol_closes in enumerate(closes, 1)
        for price in zip(dates, symbol_closes, strict=True)
    ]
    write(warehouse, schemas.FACT_PRICE, prices)
    august = date(2024, 8, 1)
    expected = [
        (august, 1, 1, -0.5, 0),
        (august, 2, 1, 1, 0.5),
        (august, 4, 1, 1, -0.5),
    ]
    assert answer("momentum_quintiles") == expected


def test_day_in_overlapping_ex_dividend_windows_counts_for_each_event(
    warehouse, answer
):
    write_closes(
        warehouse, {"AAA": [100, 110, None, 99, 99], "BBB": [10, 10, 10, 10, 12]}
    )
    write_dividends(warehouse, (1, 1, 1), (1, 2, 1), (1, 3, 1))
    assert answer("ex_dividend_study") == [
        approx_row(-1, 1, 0.1, 0.05),
        approx_row(0, 2, 0.0, 0.0),
        approx_row(1, 2, -0.05, -0.075),
        approx_row(2, 1, 0.0, -0.1),
    ]


def test_dividend_without_price_is_reinvested_at_next_close(warehouse, answer):
    write_closes(warehouse, {"AAA": [50, None, 50, 25]})
    write_dividends(warehouse, (1, 0, 9), (1, 1, 2), (1, 2, 3), (1, 3, -1))
    assert answer("total_return_index") == [
        approx_row("AAA", DATES[0], 50, 0.0, 100.0, 100.0),
        approx_row("AAA", DATES[2], 50, 5.0, 110.0, 100.0),
        approx_row("AAA", DATES[3], 25, 0.0, 55.0, 50.0),
    ]


def test_vwap_skips_incomplete_bars_and_resets_daily(warehouse, answer):
    write_dimensions(warehouse, ["AAA"], [])
    bars = {
        at("14:30"): (12, 8, 10, 100),
        at("14:31"): (99, None, 99, 100),
        at("14:32"): (99, 99, 99, 0),
        at("23:59"): (25, 25, 10, 300),
        at("00:00", DATES[1]): (12, 8, 10, 100),
    }
    columns = "ts_utc", "high", "low", "close", "volume", "symbol_id"
    rows = [
        dict(zip(columns, (ts, *values, 1), strict=True)) for ts, values in bars.items()
    ]
    write(warehouse, schemas.FACT_INTRADAY, rows)
    expected = [approx_row(100, 10.0), approx_row(400, 17.5), approx_row(100, 10.0)]
    assert [row[3:] for row in answer("running_vwap")] == expected


def test_freshness_counts_trading_days_since_last_close(warehouse, answer):
    closes = {
        "A": [1] * 22,
        "B": [1, 1, 0, *[None] * 19],
        "C": [1, 1],
        "D": [1, 1],
        "E": [None],
    }
    write_closes(warehouse, closes)
    assert answer("symbol_freshness") == [
        ("A", DATES[21], 0, "current"),
        ("B", DATES[2], 19, "behind"),
        ("C", DATES[1], 20, "dormant"),
        ("D", DATES[1], 20, "dormant"),
        ("E", None, None, "never_priced"),
    ]
