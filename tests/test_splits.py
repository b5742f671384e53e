"""Test that adjusting for stock splits recovers the original price series."""

import numpy as np
import pytest

from quotemill import schemas
from quotemill.analytics.queries import split_adjusted_prices, split_reconciliation
from tests.support.build import days, make_fact_price, write, write_dimensions
from tests.support.compare import run_sql, sorted_rows


def test_adjusts_for_splits_without_treating_bad_closes_as_splits(spark, warehouse):
    dates = days(40)
    true_closes = 60 * np.exp(
        np.cumsum(np.random.default_rng(0).normal(0, 0.02, len(dates)))
    )
    splits = {5: 2, 15: 0.1, 25: 1.5}
    split_factors = [
        np.prod([ratio for i, ratio in splits.items() if i > n])
        for n in range(len(dates))
    ]
    # Inject synthetic errors by multiplying these closes by 10.
    errors = np.where(np.isin(range(len(dates)), [0, 10, 39]), 10, 1)
    write_dimensions(warehouse, ["AAA"], dates)
    rows = [
        make_fact_price(
            1, day, round(close * factor * error, 6), adj_close=round(close, 6)
        )
        | {"volume": round(3000 / factor)}
        for day, close, factor, error in zip(
            dates, true_closes, split_factors, errors, strict=True
        )
    ]
    write(warehouse, schemas.FACT_PRICE, rows)

    actual = sorted_rows(split_adjusted_prices(spark, warehouse.root.path))

    assert {n: row[3] for n, row in enumerate(actual) if row[3] != 1} == splits
    assert [row[4] for row in actual] == pytest.approx(true_closes * errors)
    assert [row[5] for row in actual] == pytest.approx([3000] * len(dates))


@pytest.mark.parametrize("ratio", [2, 5 / 4, 4 / 3, 1 / 3, 0.1])
def test_split_is_detected_on_any_day_even_without_adjusted_close(
    spark, warehouse, ratio
):
    dates = days(8)
    split_days = {"SECOND": 1, "MIDDLE": 4, "LAST": 7, "UNADJUSTED": 3}
    write_dimensions(warehouse, split_days, dates)
    rows = [
        make_fact_price(
            symbol_id, day, round((60 + n) * (ratio if n < split_day else 1), 6)
        )
        | {"adj_close": None if symbol == "UNADJUSTED" and 2 <= n <= 4 else 60 + n}
        for symbol_id, (symbol, split_day) in enumerate(split_days.items(), 1)
        for n, day in enumerate(dates)
    ]
    write(warehouse, schemas.FACT_PRICE, rows)
    if ratio == 0.1:
        # At either end of a series, only a split notice distinguishes this from a decimal error.
        notices = [
            {
                "action_id": n,
                "symbol": name,
                "ex_date": dates[split_days[name]],
                "split_ratio": r,
            }
            for name in ("SECOND", "LAST")
            for n, r in enumerate([10, 0.1])
        ]
        write(warehouse, schemas.CORPORATE_ACTIONS, notices)

    actual = sorted_rows(split_adjusted_prices(spark, warehouse.root.path))

    assert {row[0]: dates.index(row[1]) for row in actual if row[3] != 1} == split_days
    assert [row[4] for row in actual] == pytest.approx([*range(60, 68)] * 4)


def test_every_positive_close_is_adjusted(spark, awkward_dir):
    positive_closes_sql = """SELECT symbol, date_value, close
                FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
                WHERE close > 0"""
    actual = sorted_rows(split_adjusted_prices(spark, awkward_dir))
    assert [row[:3] for row in actual] == sorted_rows(
        run_sql(positive_closes_sql, awkward_dir)
    )
    assert all(row[3] > 0 and row[4] > 0 for row in actual)


def test_split_notices_are_reconciled_with_prices(spark, warehouse):
    dates, splits = days(20), {3: 2, 6: 3, 9: 4}
    write_dimensions(warehouse, ["AAA"], dates)
    split_factors = [
        np.prod([ratio for i, ratio in splits.items() if i > n]) for n in range(20)
    ]
    prices = [
        make_fact_price(1, dates[n], split_factors[n], adj_close=1)
        for n in range(1, 19)
        if n != 3
    ]
    write(warehouse, schemas.FACT_PRICE, prices)
    notices = [
        (0, 2),
        (3, 2),
        (6, 5),
        (12, 2),
        (15, 2),
        (15, 1),
        (16, -2),
        (17, None),
        (19, 2),
    ]
    rows = [
        {
            "action_id": action_id,
            "symbol": "AAA",
            "ex_date": dates[day],
            "split_ratio": ratio,
        }
        for action_id, (day, ratio) in enumerate(notices)
    ]
    write(warehouse, schemas.CORPORATE_ACTIONS, rows)

    assert sorted_rows(split_reconciliation(spark, warehouse.root.path)) == [
        ("AAA", dates[4], 2, 2, "confirmed"),
        ("AAA", dates[6], 3, 5, "other_ratio"),
        ("AAA", dates[9], 4, None, "not_noticed"),
        ("AAA", dates[12], None, 2, "not_in_prices"),
    ]
