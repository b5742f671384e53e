"""Streaming queries produce the same tables regardless of batch boundaries and restarts."""

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.loads.dimensions import load_symbols
from quotemill.marts import catalog
from quotemill.queries import QUERIES
from quotemill.schemas import CANDLES_MART, FACT_INTRADAY, STG_INTRADAY, VENDOR_INTRADAY
from quotemill.sources.topic import FolderTopic
from quotemill.streaming import (
    boards,
    chain,
    consumer,
    firsts,
    live_page,
    loaders,
    producer,
)
from quotemill.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tests.support.build import (
    DAY,
    at,
    calendar_day,
    days,
    append_delivery,
    make_df,
    make_poll,
    make_staged_bar,
    make_staged_price,
    make_fact_price,
    write_closes,
    write_dimensions,
)
from tests.support.compare import collect_rows, sorted_rows

STREAMS = [name for name, query in QUERIES.items() if "streaming" in query.__module__]
# These streams depend on arrival order, so they process each delivery as a whole.
ORDER_DEPENDENT_STREAMS = [
    "intraday_producer_stream",
    "intraday_feed_to_candles",
    "stream_latest_quote",
    "stream_distinct_bars",
    "stream_price_alerts",
]
FEEDS = {spec.name for spec in (STG_INTRADAY, VENDOR_INTRADAY, schemas.TICK_MESSAGES)}
POLL_INPUT_TABLES = (VENDOR_INTRADAY, *schemas.DIMENSIONS, FACT_INTRADAY)
N_SPLITS = 3


def split_feeds(source_dir: str, target_dir: Path, in_order: bool) -> None:
    """Copy the tables, splitting each feed into ordered deliveries or one of unsorted files."""
    for file in Path(source_dir).iterdir():
        table = pq.read_table(file)
        if file.stem not in FEEDS:
            pq.write_table(table, target_dir / file.name)
            continue
        table = table.sort_by(table.column_names[0]) if in_order else table
        size = table.num_rows // N_SPLITS + 1
        for split in range(N_SPLITS):
            folder = f"{file.stem}/deliveries/{split}" if in_order else file.name
            path = target_dir / folder / f"{split}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(table.slice(split * size, size), path)
            os.utime(path, (time.time(), time.time() - N_SPLITS + split))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def topic(warehouse):
    return FolderTopic(warehouse.journal(schemas.TICK_MESSAGES))


@pytest.fixture
def polls(warehouse):
    return warehouse.journal(VENDOR_INTRADAY).stream()


def test_out_of_order_seq_raises_or_warns(warehouse, caplog):
    append_delivery(
        warehouse,
        STG_INTRADAY,
        *[make_staged_bar(seq, "14:30", (1,) * 5) for seq in (1, 3)],
    )
    boards.start_quote_board(warehouse, AVAILABLE_NOW).awaitTermination()
    append_delivery(warehouse, STG_INTRADAY, make_staged_bar(2, "14:31", (1,) * 5))
    with pytest.raises(StreamingQueryException, match="got seq 2 after 3"):
        boards.start_quote_board(warehouse, AVAILABLE_NOW).awaitTermination()
    assert warehouse.read(boards.QUOTE_BOARD).first().rows_seen == 2

    caplog.clear()
    boards.start_quote_board(
        warehouse, TriggerConfig(warn_only=True)
    ).awaitTermination()
    assert "got seq 2 after 3" in caplog.text
    assert warehouse.read(boards.QUOTE_BOARD).first().rows_seen == 3


def test_consumer_assigns_contiguous_seq_across_partitions(warehouse, topic):
    append_delivery(warehouse, STG_INTRADAY, make_staged_bar(50, "14:00", (1,) * 5))
    payload = b'{"symbol":"AAA","ts_utc":"2024-01-02T14:30:00Z"}'
    for offset in (1, 2):
        sent_times = {
            partition: at(f"14:{offset}{9 - partition}") for partition in range(3)
        }
        messages = [
            {"msg_partition": partition, "sent_at": ts}
            for partition, ts in sent_times.items()
        ]
        common_fields = {"msg_offset": offset, "msg_value": payload}
        append_delivery(
            warehouse,
            schemas.TICK_MESSAGES,
            *[message | common_fields for message in messages],
        )
        consumer.start_consumer(
            warehouse, topic, "earliest", AVAILABLE_NOW
        ).awaitTermination()
    staged = sorted_rows(warehouse.read(STG_INTRADAY).select("staged_at", "seq"))
    assert [seq for _, seq in staged] == list(range(50, 57))


def test_late_poll_appears_in_next_refresh(warehouse, polls):
    write_dimensions(warehouse, ["AAA"], [])
    for poll_id, now in [(1, at("15:00:10")), (2, at("15:00:30"))]:
        append_delivery(
            warehouse,
            VENDOR_INTRADAY,
            make_poll(poll_id, (f"14:5{poll_id}", 5.0 * poll_id)),
        )
        live_page.start_live_page(
            warehouse, polls, AVAILABLE_NOW, lambda now=now: now, 10
        )
    assert sorted_rows(warehouse.read(live_page.PAGE_CHANGES)) == [
        ("AAA", at("15:00:10"), 1, at("14:51"), 5, None),
        ("AAA", at("15:00:20"), 2, at("14:52"), 10, 5),
    ]
    page_df = warehouse.read(live_page.LIVE_PAGE).select("close", "delta")
    assert collect_rows(page_df) == [(5, None), (10, 5)]
    assert warehouse.read(FACT_INTRADAY).count() == 2


def test_mart_sync_picks_up_writes_from_another_process(spark, warehouse, monkeypatch):
    def read_closes():
        return collect_rows(spark.sql("SELECT close FROM vw_price_daily"))

    write_closes(warehouse, {"AAA": [10]})
    catalog.register_mart(warehouse, catalog.PRICE_VIEW)
    with monkeypatch.context() as patch:
        patch.setattr("quotemill.storage.followers.notify", lambda _: None)
        updates_df = make_df(spark, schemas.FACT_PRICE, [make_fact_price(1, DAY, 20)])
        warehouse.table(schemas.FACT_PRICE).upsert(updates_df)
    assert read_closes() == [(10,)]
    query = boards.start_mart_sync(warehouse, "1 second")
    try:
        wait_until(lambda: read_closes() == [(20,)])
    finally:
        query.stop()


def test_producer_deduplicates_only_against_last_sent_timestamp(
    warehouse, topic, polls
):
    write_dimensions(warehouse, ["AAA"], [])
    runs = [[(1, "14:30"), (2, "14:30")], [(3, "14:30"), (4, "14:31")], [(5, "14:30")]]
    for run in runs:
        append_delivery(
            warehouse,
            VENDOR_INTRADAY,
            *[make_poll(n, (start, float(n))) for n, start in run],
        )
        producer.start_producer(
            warehouse, polls, topic, AVAILABLE_NOW
        ).awaitTermination()
    assert sorted_rows(topic.journal.read().select("msg_offset")) == [(1,), (4,), (5,)]


def test_malformed_message_is_quarantined_once_with_raw_bytes(warehouse, topic):
    # The payload is synthetic and deliberately corrupted.
    message = {
        "msg_offset": 1,
        "msg_partition": 0,
        "sent_at": at("14:30"),
        "msg_value": b"{\xff",
    }
    for _ in range(2):
        append_delivery(warehouse, schemas.TICK_MESSAGES, message, message)
        consumer.start_consumer(
            warehouse, topic, "earliest", AVAILABLE_NOW
        ).awaitTermination()
    quarantined_df = warehouse.read(consumer.UNREADABLE_MESSAGES).select(
        "msg_value", "fault"
    )
    assert collect_rows(quarantined_df) == [(b"{\xff", "not_utf8")]
    assert not warehouse.has(STG_INTRADAY)


def test_empty_poll_writes_nothing(warehouse, polls):
    write_dimensions(warehouse, ["AAA"], [])
    append_delivery(
        warehouse,
        VENDOR_INTRADAY,
        make_poll(1),
        make_poll(2, ("14:30", 1.0), symbol="ZZZ"),
    )
    loaders.start_direct_load(warehouse, polls, AVAILABLE_NOW).awaitTermination()
    assert not warehouse.has(STG_INTRADAY) and not warehouse.has(FACT_INTRADAY)


def test_candles_refresh_on_late_bar_or_date_dimension_change(spark, warehouse):
    def load_and_read_candles():
        loaders.start_scheduled_load(warehouse, AVAILABLE_NOW).awaitTermination()
        return collect_rows(warehouse.read(CANDLES_MART).select(*schemas.CANDLE_VALUES))

    write_dimensions(warehouse, ["AAA"], [])
    first_ohlcv = (10, 12, 9, 11, 100)
    last_ohlcv = (14, 14, 8, 9, 300)
    append_delivery(
        warehouse,
        STG_INTRADAY,
        make_staged_bar(1, "14:30", first_ohlcv),
        make_staged_bar(2, "14:34", last_ohlcv),
    )
    assert load_and_read_candles() == []

    warehouse.table(schemas.DIM_DATE).replace(
        make_df(spark, schemas.DIM_DATE, [calendar_day(DAY)])
    )
    assert load_and_read_candles() == [(10, 14, 8, 9, 400)]

    late_staged_at = at("09:00") + timedelta(days=8)
    late_bar = make_staged_bar(3, "14:31", (11, 20, 11, 12, 10), staged=late_staged_at)
    append_delivery(warehouse, STG_INTRADAY, late_bar)
    assert load_and_read_candles() == [(10, 20, 8, 9, 410)]
    assert warehouse.read(STG_INTRADAY).isEmpty()


def test_symbol_added_between_loads_gets_only_subsequent_bars(warehouse):
    write_dimensions(warehouse, ["AAA"], [DAY])
    for seq, start in enumerate(["14:30", "14:35"]):
        append_delivery(
            warehouse, STG_INTRADAY, make_staged_bar(seq, start, (1, 1, 1, 1, 1), "BBB")
        )
        loaders.start_scheduled_load(warehouse, AVAILABLE_NOW).awaitTermination()
        append_delivery(warehouse, schemas.STG_PRICE, make_staged_price("BBB", DAY, 1))
        load_symbols(warehouse)
    assert collect_rows(warehouse.read(CANDLES_MART).select("symbol", "ts_5m")) == [
        ("BBB", at("14:35"))
    ]


def test_recent_closes_cache_reloads_only_for_earlier_date_or_new_prices(
    spark, warehouse
):
    write_closes(warehouse, {"AAA": [1, 2, 3, 0, 5]})
    dates = days(5)
    cache = firsts.RecentClosesCache(warehouse)

    cached_df = cache.since(dates[3])
    assert sorted_rows(cached_df.select("prev_close")) == [(3,), (5,)]
    assert cache.since(dates[4]) is cached_df
    assert sorted_rows(cache.since(dates[2]).select("prev_close")) == [(2,), (3,), (5,)]

    updates_df = make_df(spark, schemas.FACT_PRICE, [make_fact_price(1, dates[3], 4)])
    warehouse.table(schemas.FACT_PRICE).upsert(updates_df)
    assert sorted_rows(cache.since(dates[4]).select("prev_close")) == [(4,), (5,)]


def test_live_window_evicts_expired_bars_without_new_input(warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    bars = [
        make_staged_bar(n, start, (0, 0, 0, n, 0))
        for n, start in [(1, "14:30"), (3, "14:50")]
    ]
    append_delivery(warehouse, STG_INTRADAY, *bars)
    clock_times = [at("15:00")]

    def read_live_window():
        return sorted_rows(warehouse.read(boards.LIVE_WINDOW).select("close", "delta"))

    loaders.start_scheduled_load(
        warehouse, AVAILABLE_NOW, publishers=[]
    ).awaitTermination()
    query = boards.start_live_window(
        warehouse, TriggerConfig("1 second"), lambda: clock_times[-1]
    )
    try:
        wait_until(lambda: read_live_window() == [(1, None), (3, 2)])
        clock_times.append(at("15:01"))
        wait_until(lambda: read_live_window() == [(3, None)])
    finally:
        query.stop()


def test_running_pipeline_propagates_new_polls_to_candles(warehouse, topic, polls):
    write_dimensions(warehouse, ["AAA"], [DAY])
    queries = chain.start_feed_to_candles(
        warehouse, polls, topic, TriggerConfig("1 second")
    )
    try:
        append_delivery(
            warehouse,
            VENDOR_INTRADAY,
            make_poll(1, ("14:30", 5.0)),
            make_poll(2, ("14:31", 6.0)),
        )
        wait_until(lambda: not warehouse.read(CANDLES_MART).isEmpty())
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(
        warehouse.read(CANDLES_MART).select("close_5m", "volume_5m")
    ) == [(6, 20)]
