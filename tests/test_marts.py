"""Check returns, candles and their dashboard pages against hand-calculated values."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.dashboard import daily, live, publishing, slices
from quotemill.dashboard.selection import Selection
from quotemill.marts import catalog, views
from quotemill.marts.candles import compute_candles, refresh_candles
from quotemill.marts.returns import compute_returns, refresh_returns
from quotemill.quality.rules import IntegrityError, require_unique_steps
from quotemill.schemas import CANDLES_MART, FACT_INTRADAY
from tests.support import build
from tests.support.build import at, days, make_df, write, write_closes, write_dimensions
from tests.support.compare import assert_tables_equal, collect_rows, sorted_rows

TUE, WED, THU, FRI = days(4)
CLOSES = {
    "AAA": [100, 110, 99, 99],
    "BBB": [0, 50, None, 55],
    "CCC": [10],
    "DDD": [10, 0],
}


def bars(values_by_time):
    return [
        {"intraday_id": intraday_id, "symbol_id": 1, "ts_utc": time}
        | build.make_bar_values(*values)
        for intraday_id, (time, values) in enumerate(values_by_time.items())
    ]


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_returns_use_partial_windows_and_null_for_undefined_ratios(warehouse):
    write_closes(warehouse, CLOSES)
    returns_df = compute_returns(warehouse).orderBy("symbol", "trade_date")
    metrics_df = returns_df.select(
        "daily_return", "log_return", "sma_20", "vol_20d_annualized"
    )
    assert collect_rows(metrics_df) == approx_rows(
        [
            (None, None, 100, None),
            (0.1, 0.095310, 105, None),
            (-0.1, -0.105361, 103, 2.244994),
            (0, 0, 102, 1.587451),
            (None, None, 0, None),
            (None, None, 25, None),
            (None, None, 25, None),
            (None, None, 35, None),
            (None, None, 10, None),
            (None, None, 10, None),
            (-1, None, 5, None),
        ]
    )


def test_rolling_windows_span_20_and_50_rows(warehouse):
    write_closes(warehouse, {"AAA": range(1, 61)})
    boundary_df = compute_returns(warehouse).filter("close IN (20, 21, 22, 50, 51)")
    assert sorted_rows(
        boundary_df.select("sma_20", "sma_50", "vol_20d_annualized")
    ) == approx_rows(
        [
            (10.5, 10.5, 3.610686),
            (11.5, 11, 3.547736),
            (12.5, 11.5, 1.815587),
            (40.5, 25.5, 0.063157),
            (41.5, 26.5, 0.059932),
        ]
    )


def test_mart_with_duplicate_key_is_not_published(spark, warehouse):
    write_closes(warehouse, {"AAA": [100]})
    refresh_returns(warehouse)
    duplicate_df = make_df(
        spark, schemas.FACT_PRICE, [build.make_fact_price(1, TUE, 101)]
    )
    warehouse.table(schemas.FACT_PRICE).append(duplicate_df)
    with pytest.raises(IntegrityError, match="mv_returns_daily repeats"):
        refresh_returns(warehouse)
    assert collect_rows(warehouse.read(schemas.RETURNS_MART).select("close")) == [
        (100,)
    ]


@pytest.mark.parametrize(
    "extra", [("AAA", -65), ("AAA", 63), ("AAA", None), (None, 500)]
)
def test_detects_single_duplicate_or_null_key(spark, extra):
    def validate_keys(keys):
        rows = [{"symbol": symbol, "date_sk": step} for symbol, step in keys]
        require_unique_steps(
            CANDLES_MART, make_df(spark, CANDLES_MART, rows), F.col("date_sk")
        )

    valid_keys = [
        (symbol, step) for symbol in ("AAA", "BBB") for step in range(-130, 130)
    ]
    validate_keys(valid_keys)
    with pytest.raises(IntegrityError):
        validate_keys([*valid_keys, extra])


def test_candles_with_duplicate_symbol_are_not_published(warehouse):
    write_dimensions(warehouse, ["AAA", "AAA"], [TUE])
    bar = bars({at("14:30"): (1, 1, 1, 1, 1)})[0]
    write(warehouse, FACT_INTRADAY, [bar, bar | {"intraday_id": 9, "symbol_id": 2}])
    with pytest.raises(IntegrityError, match="mv_intraday_ohlcv_5m repeats"):
        refresh_candles(warehouse)
    assert not warehouse.has(CANDLES_MART)


def test_candles_preserve_null_open_and_skip_empty_intervals(warehouse):
    write_dimensions(warehouse, ["AAA"], [TUE])
    values_by_time = {
        at("14:30"): (10, 12, 9, 11, 100),
        at("14:32"): (11, 15, 10, 14, 200),
        at("14:34"): (14, 14, 8, 9, 300),
        at("14:35"): (None, 10, 9, 10, 50),
        at("14:36"): (10, 11, 10, 11, None),
        at("14:45"): (12, 12, 12, 12, 0),
        at("14:30", WED): (1, 1, 1, 1, 1),
    }
    write(warehouse, FACT_INTRADAY, bars(values_by_time))
    refresh_candles(warehouse)
    assert warehouse.read(CANDLES_MART).count() == 3
    assert collect_rows(slices.get_candle_page(warehouse, TUE, "AAA")) == [
        ("AAA", at("14:30"), 10, 15, 8, 9, 600),
        ("AAA", at("14:35"), None, 11, 9, 11, 50),
        ("AAA", at("14:45"), 12, 12, 12, 12, 0),
    ]


@pytest.mark.parametrize(
    ("zone", "dates"),
    [
        ("UTC", [WED, WED]),
        ("Australia/Sydney", [WED, THU]),
        ("America/New_York", [TUE, WED]),
    ],
)
def test_incremental_refresh_matches_full_rebuild_in_any_time_zone(
    spark, warehouse, zone, dates
):
    write_dimensions(warehouse, ["AAA"], days(8))
    times = [at(time, day) for day in days(8) for time in ("01:00", "23:00")]
    write(warehouse, FACT_INTRADAY, bars(dict.fromkeys(times, (1, 1, 1, 1, 1))))
    refresh_candles(warehouse, zone)
    unaffected_files = warehouse.table(CANDLES_MART).read_since(FRI).inputFiles()

    late_bars = bars({at(time, WED): (2, 2, 2, 2, 2) for time in ("01:01", "23:01")})
    warehouse.table(FACT_INTRADAY).upsert(make_df(spark, FACT_INTRADAY, late_bars))
    refresh_candles(warehouse)

    mart = warehouse.table(CANDLES_MART)
    assert_tables_equal(mart.read(), compute_candles(warehouse, zone))
    assert (
        sorted(row.trade_date for row in mart.read().filter("volume_5m = 3").collect())
        == dates
    )
    assert set(mart.read_since(FRI).inputFiles()) == set(unaffected_files)


def test_trailing_window_has_inclusive_start_and_no_upper_bound(warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    closes = {"14:29": 1, "14:30": 2, "15:00": 4, "15:01": 7}
    write(
        warehouse,
        FACT_INTRADAY,
        bars({at(t): (0, 0, 0, c, 0) for t, c in closes.items()}),
    )
    deltas_df = live.compute_deltas(
        views.read_trailing_bars(warehouse, at("15:00")), tail=2
    )
    expected = [(2, None, False), (4, 2, True), (7, 3, True)]
    assert collect_rows(deltas_df.select("close", "delta", "in_tail")) == expected


def test_trailing_view_defaults_to_current_time(warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    values_by_time = {
        datetime.now(UTC) - timedelta(minutes=age): (0, 0, 0, 0, age) for age in (5, 35)
    }
    write(warehouse, FACT_INTRADAY, bars(values_by_time))
    volumes_df = catalog.query_marts(
        warehouse, "SELECT volume FROM vw_intraday_last_30m"
    )
    assert collect_rows(volumes_df) == [(5,)]


def test_returns_page_metrics_use_history_before_date_range(warehouse):
    write_closes(warehouse, CLOSES | {"x' OR '1' = '1": [1, 1, 1]})
    refresh_returns(warehouse)
    page_df = slices.get_returns_page(warehouse, "AAA", THU, THU).select(
        "daily_return_pct", "sma_20"
    )
    assert collect_rows(page_df) == approx_rows([(-10, 103)])
    assert slices.get_returns_page(warehouse, "x' OR '1' = '1").count() == 3


def test_metrics_compare_last_two_selected_quotes(warehouse):
    write_closes(warehouse, CLOSES)
    metrics_df = daily.latest_metrics(Selection(date_to=WED).prices(warehouse))
    labels_df = daily.with_change_labels(metrics_df).select(
        "symbol", "change_label", "change_pct_label"
    )
    assert sorted_rows(labels_df) == [
        ("AAA", "+10.00", "+10.00%"),
        ("BBB", "+50.00", "–"),
        ("DDD", "-10.00", "-100.00%"),
    ]


def test_price_history_is_sorted_by_symbol_then_date_descending(warehouse):
    write_closes(warehouse, CLOSES)
    history_df = daily.price_history(
        Selection(["DDD", "AAA"], WED, THU).prices(warehouse)
    )
    assert [row[:2] for row in collect_rows(history_df)] == [
        ("AAA", THU),
        ("AAA", WED),
        ("DDD", WED),
    ]
    assert Selection([]).prices(warehouse).isEmpty()


def test_registered_views_reflect_new_loads_and_clock_updates(spark, warehouse):
    def read_closes(view):
        return sorted_rows(spark.sql(f"SELECT close FROM {view}"))

    write_closes(warehouse, {"AAA": [10]})
    write(
        warehouse, FACT_INTRADAY, bars({at("14:30"): (1,) * 5, at("14:50"): (2,) * 5})
    )
    catalog.register_marts(warehouse, at("15:00"))
    assert read_closes("vw_price_daily") == [(10,)] and read_closes(
        "vw_intraday_last_30m"
    ) == [(1,), (2,)]

    revised_df = make_df(spark, schemas.FACT_PRICE, [build.make_fact_price(1, TUE, 20)])
    warehouse.table(schemas.FACT_PRICE).upsert(revised_df)
    catalog.advance_clock(spark, at("15:01"))
    assert read_closes("vw_price_daily") == [(20,)] and read_closes(
        "vw_intraday_last_30m"
    ) == [(2,)]


def test_published_pages_are_read_in_display_order(warehouse):
    def read_page_column(name, column, symbols=None):
        return [
            row[column]
            for row in publishing.read_page(warehouse, name, symbols).collect()
        ]

    write_closes(warehouse, CLOSES)
    write(warehouse, FACT_INTRADAY, bars({at(f"14:3{n}"): (n,) * 5 for n in (2, 1, 3)}))
    publishing.publish_pages(
        warehouse, Selection(["AAA", "DDD"], date_to=THU), at("15:00")
    )
    assert read_page_column("returns", "close", "AAA") == [100, 110, 99, 99]
    assert read_page_column("quotes", "close") == [99, 110, 100, 0, 10]
    assert read_page_column("ticks", "close") == [3, 2, 1]
    assert read_page_column("volume", "trade_date") == [TUE, TUE, WED, WED, THU]
    assert read_page_column("volume", "date_volume", "AAA") == [2000, 2000, 1000]
