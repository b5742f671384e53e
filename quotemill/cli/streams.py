"""CLI commands for streaming jobs, which run until stopped or, with `--once`, until caught up."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.cli.commands import FORMAT_OPTION, CommandRegistry, flag, option
from quotemill.marts.candles import refresh_candles
from quotemill.schemas import TICK_MESSAGES, VENDOR_INTRADAY
from quotemill.sources.files import stream_table
from quotemill.sources.topic import FolderTopic, KafkaTopic, Topic
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import (
    boards,
    consumer,
    firsts,
    loaders,
    monitors,
    producer,
    windows,
)
from quotemill.streaming.chain import start_feed_to_candles
from quotemill.streaming.live_page import start_live_page
from quotemill.streaming.runner import TriggerConfig

PUBLISHERS = {
    "candles": refresh_candles,
    "live-window": boards.make_live_window_publisher(),
}

WATCHERS = {
    "live-window": boards.start_live_window,
    "quote-board": boards.start_quote_board,
    "distinct-bars": firsts.start_distinct_bars,
    "price-alerts": firsts.start_price_alerts,
    "timely-candles": windows.start_timely_candles,
    "sliding-activity": windows.start_sliding_activity,
    "feed-sessions": monitors.start_feed_sessions,
}

POLLS_OPTION = option(
    "--polls", "folder in which the vendor's polls arrive", required=True
)
KAFKA_OPTION = option(
    "--kafka", "default: a folder topic", nargs=2, metavar=("SERVERS", "TOPIC")
)
START_OPTION = option(
    "--start", "without saved offsets", default="latest", choices=["earliest", "latest"]
)
PUBLISH_OPTION = option("--publish", "default: candles", nargs="+", choices=PUBLISHERS)
REFRESH_OPTION = option(
    "--refresh", "seconds between refreshes of the page", type=int, default=5
)
TRIGGER_OPTIONS = (
    option("--every", 'interval between micro-batches, such as "30 seconds"'),
    flag("--once", "work off what has arrived, then stop"),
    option(
        "--batch-size",
        "files or messages per micro-batch of --every or --once",
        type=int,
    ),
    flag(
        "--warn-only", "with --every or --once: go on when input arrives out of order"
    ),
)

commands = CommandRegistry()


@commands.add("direct", POLLS_OPTION, FORMAT_OPTION, *TRIGGER_OPTIONS)
def _direct(warehouse: Warehouse, given: Namespace) -> None:
    """Stream polls directly into the intraday fact table."""
    _await_termination(
        loaders.start_direct_load(
            warehouse,
            _read_poll_stream(warehouse, given),
            **_build_trigger_kwargs(given)
        )
    )


@commands.add("produce", POLLS_OPTION, FORMAT_OPTION, KAFKA_OPTION, *TRIGGER_OPTIONS)
def _produce(warehouse: Warehouse, given: Namespace) -> None:
    """Stream polls to the tick topic."""
    polls = _read_poll_stream(warehouse, given)
    topic = _build_topic(warehouse, given)
    _await_termination(
        producer.start_producer(warehouse, polls, topic, **_build_trigger_kwargs(given))
    )


@commands.add("consume", KAFKA_OPTION, START_OPTION, *TRIGGER_OPTIONS)
def _consume(warehouse: Warehouse, given: Namespace) -> None:
    """Stream the tick topic into staging."""
    topic = _build_topic(warehouse, given)
    _await_termination(
        consumer.start_consumer(
            warehouse, topic, given.start, **_build_trigger_kwargs(given)
        )
    )


@commands.add("load", PUBLISH_OPTION, *TRIGGER_OPTIONS)
def _load(warehouse: Warehouse, given: Namespace) -> None:
    """Stream staged bars into the intraday fact table, refreshing the candles or live window."""
    publishers = [PUBLISHERS[name] for name in given.publish or ["candles"]]
    _await_termination(
        loaders.start_scheduled_load(
            warehouse, publishers=publishers, **_build_trigger_kwargs(given)
        )
    )


@commands.add("feed", POLLS_OPTION, FORMAT_OPTION, KAFKA_OPTION, *TRIGGER_OPTIONS)
def _feed(warehouse: Warehouse, given: Namespace) -> None:
    """Run `produce`, `consume` and `load` together."""
    polls = _read_poll_stream(warehouse, given)
    topic = _build_topic(warehouse, given)
    _await_termination(
        *start_feed_to_candles(warehouse, polls, topic, **_build_trigger_kwargs(given))
    )


@commands.add(
    "live-page", POLLS_OPTION, FORMAT_OPTION, REFRESH_OPTION, *TRIGGER_OPTIONS
)
def _live_page(warehouse: Warehouse, given: Namespace) -> None:
    """Stream polls into the intraday fact table; refresh and log the live page independently."""
    polls = _read_poll_stream(warehouse, given)
    _await_termination(
        *start_live_page(
            warehouse,
            polls,
            refresh_seconds=given.refresh,
            **_build_trigger_kwargs(given)
        )
    )


@commands.add(
    "watch", option("table", "to keep current", choices=WATCHERS), *TRIGGER_OPTIONS
)
def _watch(warehouse: Warehouse, given: Namespace) -> None:
    """Continuously update a table derived from the staged bars."""
    _await_termination(WATCHERS[given.table](warehouse, **_build_trigger_kwargs(given)))


@commands.add("audit", POLLS_OPTION, FORMAT_OPTION, *TRIGGER_OPTIONS)
def _audit(warehouse: Warehouse, given: Namespace) -> None:
    """Reconcile polls against staged bars to detect late or missing bars."""
    _await_termination(
        monitors.start_delivery_audit(
            warehouse,
            _read_poll_stream(warehouse, given),
            **_build_trigger_kwargs(given)
        )
    )


def _build_trigger_kwargs(given: Namespace) -> dict[str, TriggerConfig]:
    """Return the requested trigger override, or an empty dict to use each stream's default."""
    if not (given.once or given.every):
        return {}
    return {
        "pace": TriggerConfig(
            None if given.once else given.every, given.batch_size, given.warn_only
        )
    }


def _read_poll_stream(warehouse: Warehouse, given: Namespace) -> DataFrame:
    spark = warehouse.spark
    return stream_table(
        spark, VENDOR_INTRADAY, given.polls, given.batch_size, given.format
    )


def _build_topic(warehouse: Warehouse, given: Namespace) -> Topic:
    if given.kafka:
        return KafkaTopic(warehouse.spark, *given.kafka)
    return FolderTopic(warehouse.journal(TICK_MESSAGES))


def _await_termination(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate, raising as soon as one fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
