"""Tests that incremental loads are exactly-once, scale with new data and match a full rebuild."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.loads import daily, dimensions
from quotemill.loads.intraday import upsert_in_load_order, loading
from quotemill.marts.candles import compute_candles, refresh_candles
from quotemill.marts.returns import compute_returns, refresh_returns
from quotemill.plans.backfill import run_backfill
from quotemill.plans.corrections import apply_corrections
from quotemill.plans.intraday import run_intraday
from quotemill.plans.setup import set_up_warehouse
from quotemill.schemas import (
    CANDLES_MART,
    DIM_SYMBOL,
    FACT_INTRADAY,
    STG_INTRADAY,
    STG_PRICE,
)
from quotemill.storage import followers
from quotemill.storage.journal import Journal
from quotemill.storage.location import Location
from quotemill.storage.records import RecordStore
from quotemill.storage.table import Table
from quotemill.streaming import monitors
from quotemill.streaming.loaders import start_scheduled_load
from quotemill.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tests.support import build
from tests.support.build import (
    DAY,
    at,
    append_delivery,
    make_df,
    make_poll,
    make_staged_bar,
    make_staged_price,
)
from tests.support.compare import assert_tables_equal, sorted_rows
from tests.support.plans import executed_plans

VALID_BAR = make_staged_bar(1, "14:30", (10, 10, 9, 10, 100))
CORRECTED_BAR = make_staged_bar(2, "14:30", (10, 10, 9, 9, 120), staged=at("14:41"))
TRIGGER_CONFIGS = [AVAILABLE_NOW, TriggerConfig(batch_size=1)]


@pytest.fixture(autouse=True)
def known_members(warehouse):
    build.write_dimensions(warehouse, ["AAA"], [DAY])


def bars(warehouse):
    return sorted_rows(warehouse.read(FACT_INTRADAY).select("close", "volume"))


def files(warehouse, *specs):
    return {file for spec in specs for file in warehouse.read(spec).inputFiles()}


def parse_partition_hours(paths):
    return {int(path.split("hour_no=")[1].split("/")[0]) % 24 for path in paths}


@pytest.mark.parametrize("pace", TRIGGER_CONFIGS)
def test_stream_skips_rows_consumed_by_batch_job(warehouse, pace):
    append_delivery(
        warehouse,
        STG_INTRADAY,
        VALID_BAR,
        make_staged_bar(2, "14:31", (10, 10, -5, -5, 7)),
    )
    run_intraday(warehouse, screen=True)
    start_scheduled_load(warehouse, pace).awaitTermination()
    assert bars(warehouse) == [(10, 100)]
    assert warehouse.table(FACT_INTRADAY).version.number == 1


@pytest.mark.parametrize("pace", TRIGGER_CONFIGS)
def test_batch_job_skips_rows_loaded_by_stream(warehouse, pace):
    append_delivery(warehouse, STG_INTRADAY, VALID_BAR, CORRECTED_BAR)
    start_scheduled_load(warehouse, pace).awaitTermination()
    run_intraday(warehouse)
    assert bars(warehouse) == [(9, 120)]
    assert warehouse.table(FACT_INTRADAY).version.number == 1


def test_batch_job_skips_streamed_rows_not_marked_consumed(warehouse, monkeypatch):
    append_delivery(warehouse, STG_INTRADAY, VALID_BAR, CORRECTED_BAR)
    with monkeypatch.context() as patch:
        patch.setattr(Journal, "mark_consumed", lambda *_: None)
        start_scheduled_load(warehouse, AVAILABLE_NOW).awaitTermination()
    run_intraday(warehouse)
    assert bars(warehouse) == [(9, 120)] and warehouse.read(STG_INTRADAY).isEmpty()


def test_load_rewrites_only_late_bar_partition_and_ignores_unknown_symbols(warehouse):
    specs = FACT_INTRADAY, CANDLES_MART
    append_delivery(
        warehouse,
        STG_INTRADAY,
        *[make_staged_bar(n, f"{n}:30", (1,) * 5) for n in range(13, 17)],
    )
    run_intraday(warehouse)
    files_before = files(warehouse, *specs)

    append_delivery(warehouse, STG_INTRADAY, VALID_BAR | {"symbol": "ZZZ"})
    run_intraday(warehouse)
    assert files(warehouse, *specs) == files_before

    append_delivery(
        warehouse,
        STG_INTRADAY,
        CORRECTED_BAR,
        make_staged_bar(3, "16:00", (1,) * 5, "ZZZ"),
    )
    run_intraday(warehouse)
    assert parse_partition_hours(files(warehouse, *specs) ^ files_before) == {14}
    assert_tables_equal(warehouse.read(CANDLES_MART), compute_candles(warehouse))


def test_late_arrival_rewrites_only_affected_audit_partition(warehouse):
    def run_audit_and_list_files():
        polls_df = warehouse.journal(schemas.VENDOR_INTRADAY).stream()
        monitors.start_delivery_audit(
            warehouse, polls_df, AVAILABLE_NOW
        ).awaitTermination()
        return files(warehouse, monitors.DELIVERY_AUDIT)

    append_delivery(
        warehouse,
        schemas.VENDOR_INTRADAY,
        make_poll(1, ("13:30", 1.0)),
        make_poll(2, ("14:30", 1.0)),
    )
    files_before = run_audit_and_list_files()
    append_delivery(warehouse, STG_INTRADAY, VALID_BAR)
    assert parse_partition_hours(run_audit_and_list_files() ^ files_before) == {14}


def test_backfill_counts_volume_once_and_preserves_staging(spark, warehouse):
    polled_bars = [("14:20", 1.0), ("14:21", 2.0), ("14:21", 3.0), ("14:25", 4.0)]
    polls_df = make_df(
        spark,
        schemas.VENDOR_INTRADAY,
        [make_poll(2, *polled_bars), make_poll(1, ("14:20", 9.0))],
    )
    append_delivery(warehouse, STG_INTRADAY, VALID_BAR)
    for _ in range(2):
        restated_df = run_backfill(warehouse, polls_df, "AAA", at("14:20"), at("14:25"))
        assert sorted_rows(
            restated_df.select("close_5m", "volume_5m", "bar_count")
        ) == [(3, 20, 2)]
    run_intraday(warehouse)
    assert bars(warehouse) == [(1, 10), (3, 10), (10, 100)]
    assert_tables_equal(warehouse.read(CANDLES_MART), compute_candles(warehouse))


def test_candle_refresh_handles_late_arriving_and_renamed_symbols(spark, warehouse):
    stored_bars = [
        VALID_BAR | {"symbol_id": 1},
        VALID_BAR | {"symbol_id": 7, "ts_utc": at("16:00")},
    ]
    build.write(warehouse, FACT_INTRADAY, stored_bars)
    refresh_candles(warehouse)
    files_before = files(warehouse, CANDLES_MART)

    warehouse.table(DIM_SYMBOL).append(
        make_df(spark, DIM_SYMBOL, [{"symbol_id": 7, "symbol": "B"}])
    )
    append_delivery(warehouse, STG_PRICE, make_staged_price("C", DAY, 1))
    dimensions.load_symbols(warehouse)
    refresh_candles(warehouse)
    assert parse_partition_hours(files(warehouse, CANDLES_MART) ^ files_before) == {16}
    assert_tables_equal(warehouse.read(CANDLES_MART), compute_candles(warehouse))

    symbol_table = warehouse.table(DIM_SYMBOL)
    symbol_table.replace(
        symbol_table.read().replace("AAA", "D"), symbol_table.partitions()
    )
    refresh_candles(warehouse)
    assert sorted_rows(warehouse.read(CANDLES_MART).select("symbol")) == [
        ("B",),
        ("D",),
    ]


def test_correction_on_stale_mart_matches_full_rebuild(warehouse):
    build.write_closes(warehouse, {"AAA": [10, 10, 10], "BBB": [1, 1, 1]})
    _, second_day, third_day = build.days(3)
    refresh_returns(warehouse)
    append_delivery(
        warehouse,
        STG_PRICE,
        make_staged_price("AAA", second_day, 20),
        make_staged_price("BBB", second_day, 2),
    )
    daily.load_pending_batches(warehouse, daily.PRICE_LOAD)
    append_delivery(warehouse, STG_PRICE, make_staged_price("AAA", third_day, 30, "b"))

    assert sorted_rows(apply_corrections(warehouse).select("daily_return")) == [(0.5,)]
    assert_tables_equal(
        warehouse.read(schemas.RETURNS_MART), compute_returns(warehouse)
    )


def test_symbol_load_does_not_read_facts_or_consumed_deliveries(
    spark, warehouse, tmp_path, monkeypatch
):
    build.write(
        warehouse, FACT_INTRADAY, [VALID_BAR | {"intraday_id": 1, "symbol_id": 40}]
    )
    seeded_warehouse = set_up_warehouse(spark, f"{tmp_path}/new", source=warehouse)
    tables_read, original_read = set(), Table.read
    monkeypatch.setattr(followers, "notify", lambda _: None)
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: tables_read.add(args[0].spec.name) or original_read(*args),
    )
    for symbol in "BC":
        append_delivery(seeded_warehouse, STG_PRICE, make_staged_price(symbol, DAY, 1))
        assert (
            seeded_warehouse.journal(STG_PRICE, reader=DIM_SYMBOL.name).read().count()
            == 1
        )
        dimensions.load_symbols(seeded_warehouse)
    assert tables_read == {DIM_SYMBOL.name}
    assert sorted_rows(seeded_warehouse.read(DIM_SYMBOL).drop("name")) == [
        (1, "AAA"),
        (41, "B"),
        (42, "C"),
    ]


def test_latest_record_lookup_avoids_listing_even_with_stale_hint(
    warehouse, tmp_path, monkeypatch
):
    records = RecordStore(warehouse.root / "records")
    for number in (1, 2, 3):
        records.publish(number, f"value {number}")
    with monkeypatch.context() as patch:
        patch.delattr(Location, "names")
        assert records.latest() == (3, "value 3")
        (warehouse.root / "records" / "_latest").write_text("1")
        assert records.latest() == (3, "value 3")
    (tmp_path / "records" / "_latest").write_text("torn")
    assert records.latest() == (3, "value 3")


def test_exactly_one_concurrent_writer_succeeds(warehouse):
    records = RecordStore(warehouse.root / "records")
    barrier = Barrier(2)

    def publish(number, writer):
        barrier.wait()
        records.publish(number, writer)

    with ThreadPoolExecutor(2) as pool:
        for number in range(1, 101):
            futures = {writer: pool.submit(publish, number, writer) for writer in "ab"}
            errors = {
                writer: type(future.exception()) for writer, future in futures.items()
            }
            assert errors.pop(records.latest().value) is type(None)
            assert list(errors.values()) == [FileExistsError]


def test_selecting_latest_load_adds_no_shuffle_or_sort(spark, warehouse):
    append_delivery(
        warehouse, STG_INTRADAY, VALID_BAR, CORRECTED_BAR, CORRECTED_BAR | {"seq": 3}
    )
    with loading(warehouse) as load, executed_plans(spark) as plans:
        upsert_in_load_order(
            load, load.claim.rows.withColumn("load_no", F.minute("staged_at")), "feed"
        )

    nodes = sum((plan for plan in plans if "Sort" in plan), [])
    assert (nodes.count("Exchange"), nodes.count("Sort")) == (3, 2)
    assert bars(warehouse) == [(9, 240)]


def test_row_with_null_arrival_time_contributes_no_bar_values(warehouse):
    # Synthetic case: real staging data has no null symbols or arrival times.
    standalone_bar = make_staged_bar(3, "14:31", (1,) * 5)
    null_arrival_rows = [
        row | {"staged_at": None} for row in (CORRECTED_BAR, standalone_bar)
    ]
    append_delivery(
        warehouse,
        STG_INTRADAY,
        VALID_BAR,
        VALID_BAR,
        VALID_BAR | {"symbol": None},
        *null_arrival_rows,
    )
    start_scheduled_load(warehouse, AVAILABLE_NOW, publishers=[]).awaitTermination()

    loaded_df = warehouse.read(FACT_INTRADAY).select("ts_utc", "close", "volume")
    assert sorted_rows(loaded_df) == [(at("14:30"), 10, 200), (at("14:31"), None, None)]
