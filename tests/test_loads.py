"""Tests for staging, dimension loads and upserts on small datasets."""

import uuid
from datetime import date

import pytest

from quotemill import schemas
from quotemill.loads import daily, dimensions, intraday, staging
from quotemill.loads import queries as loads
from quotemill.quality.quarantine import QUARANTINED_BARS
from quotemill.schemas import FACT_INTRADAY, FACT_PRICE, OHLCV, STG_INTRADAY, STG_PRICE
from tests.support.build import (
    at,
    days,
    make_df,
    make_staged_bar,
    make_staged_price,
    write,
    write_dimensions,
)
from tests.support.compare import collect_rows, run_sql, sorted_rows

TUE, WED, THU = days(3)
FIRST_BAR = make_staged_bar(1, "14:30", (10, 12, 9, 12, 100))
SECOND = make_staged_bar(2, "14:30", (11, 11, 8, 10, 50))


@pytest.fixture(autouse=True)
def known_members(warehouse):
    write_dimensions(warehouse, ["AAA"], [TUE, WED, THU])


def stage_rows(warehouse, spec, *rows):
    warehouse.journal(spec).append(make_df(warehouse.spark, spec, rows))


def stored_bars(warehouse):
    return sorted_rows(warehouse.read(FACT_INTRADAY).select(*OHLCV))


def test_dimension_load_inserts_each_new_member_once(warehouse):
    leap_day = date(2024, 2, 29)
    staged_rows = [
        make_staged_price(symbol, leap_day, 1)
        for symbol in ("CCC", "AAA", "BBB", "CCC")
    ]
    stage_rows(warehouse, STG_PRICE, *staged_rows)
    for _ in range(2):
        dimensions.load_dimensions(warehouse)
        symbols = sorted_rows(warehouse.read(schemas.DIM_SYMBOL).drop("name"))
        assert symbols == [(1, "AAA"), (2, "BBB"), (3, "CCC")]
        dates = sorted_rows(warehouse.read(schemas.DIM_DATE))
        assert dates[3:] == [(20240229, leap_day, 2024, 2, 29)]


def test_batch_upsert_overwrites_with_nulls_and_preserves_other_rows(warehouse):
    first_batch = [
        make_staged_price("AAA", TUE, 100),
        make_staged_price("AAA", WED, 110),
    ]
    second_batch = [
        make_staged_price("AAA", WED, None, "b"),
        make_staged_price("AAA", THU, 99, "b"),
    ]
    stage_rows(warehouse, STG_PRICE, *first_batch, *second_batch)

    daily.load_batch(warehouse, daily.PRICE_LOAD, "a", at("01:00"))
    log_df = daily.load_batch(warehouse, daily.PRICE_LOAD, "b", at("02:00"))

    assert collect_rows(log_df.select("batch_id", "inserted_rows", "updated_rows")) == [
        ("b", 1, 1)
    ]
    assert sorted_rows(
        warehouse.read(FACT_PRICE).select("date", "close", "load_ts")
    ) == [
        (TUE, 100, at("01:00")),
        (WED, None, at("02:00")),
        (THU, 99, at("02:00")),
    ]


def test_batch_is_rejected_only_for_duplicates_of_known_symbols(warehouse):
    invalid_batch = [make_staged_price("AAA", TUE, 1)] * 2 + [
        make_staged_price("AAA", WED, 1)
    ]
    valid_batch = [make_staged_price("ZZZ", TUE, 2, "b")] * 2 + [
        make_staged_price("AAA", THU, 2, "b")
    ]
    stage_rows(warehouse, STG_PRICE, *invalid_batch, *valid_batch)

    daily.load_pending_batches(warehouse, daily.PRICE_LOAD)

    assert collect_rows(
        daily.refused(warehouse.read(daily.LOAD_LOG)).select("batch_id")
    ) == [("a",)]
    assert collect_rows(warehouse.read(FACT_PRICE).select("date", "close")) == [
        (THU, 2)
    ]
    assert daily.load_pending_batches(warehouse, daily.PRICE_LOAD).isEmpty()


def test_merges_duplicate_bars_within_load(warehouse):
    stage_rows(
        warehouse, STG_INTRADAY, FIRST_BAR, SECOND, FIRST_BAR | {"symbol": "ZZZ"}
    )
    intraday.load_pending_bars(warehouse)
    assert stored_bars(warehouse) == [(11, 12, 8, 12, 150)]
    assert warehouse.read(STG_INTRADAY).isEmpty()


@pytest.mark.parametrize("strict", [False, True])
def test_later_load_overwrites_bar_and_preserves_id(warehouse, strict):
    write(warehouse, FACT_INTRADAY, [FIRST_BAR | {"intraday_id": 7, "symbol_id": 1}])
    stage_rows(warehouse, STG_INTRADAY, SECOND, *[FIRST_BAR | {"symbol": "ZZZ"}] * 2)
    intraday.load_pending_bars(warehouse, strict=strict)
    assert stored_bars(warehouse) == [(11, 11, 8, 10, 50)]
    assert warehouse.read(FACT_INTRADAY).first().intraday_id == 7
    assert warehouse.read(STG_INTRADAY).isEmpty()


def test_strict_load_rejects_duplicates_without_modifying_tables(warehouse):
    stage_rows(
        warehouse,
        STG_INTRADAY,
        FIRST_BAR,
        SECOND,
        make_staged_bar(3, "14:31", (1, 1, 1, 1, 1)),
    )
    with pytest.raises(intraday.DuplicateBarsError) as exc_info:
        intraday.load_pending_bars(warehouse, strict=True)
    assert collect_rows(exc_info.value.conflicts) == [
        (1, "AAA", at("14:30"), 2, 1, 2, False)
    ]
    assert stored_bars(warehouse) == []
    assert warehouse.read(STG_INTRADAY).count() == 3


def test_screening_quarantines_invalid_bars(warehouse):
    stage_rows(warehouse, STG_INTRADAY, FIRST_BAR, SECOND | {"close": 100})
    intraday.load_pending_bars(warehouse, screen=True)
    assert stored_bars(warehouse) == [(10, 12, 9, 12, 100)]
    quarantined_df = warehouse.read(QUARANTINED_BARS).select(*OHLCV, "reason")
    assert collect_rows(quarantined_df) == [(11, 11, 8, 100, 50, "bad_range")]


@pytest.mark.parametrize(
    ("query", "fact"),
    [
        (loads.fact_dividend_upsert, schemas.FACT_DIVIDEND),
        (loads.intraday_merge_upsert, FACT_INTRADAY),
    ],
)
def test_upsert_preserves_existing_ids_and_assigns_unique_ids(
    spark, awkward_dir, query, fact
):
    columns = [fact.id_column, *fact.key]
    rows_before = collect_rows(
        run_sql(f"SELECT {', '.join(columns)} FROM {fact.name}", awkward_dir)
    )
    rows_after = collect_rows(query(spark, awkward_dir).select(*columns))
    assert set(rows_before) < set(rows_after)
    assert len({row[0] for row in rows_after} - {None}) == len(rows_after)
