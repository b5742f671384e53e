"""End-to-end pipeline from vendor polls, through the tick topic and staging, to the candle mart."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.topic import Topic
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.consumer import start_consumer
from quotemill.streaming.loaders import start_scheduled_load
from quotemill.streaming.producer import start_producer
from quotemill.streaming.runner import TriggerConfig, start_streams


def start_feed_to_candles(
    warehouse: Warehouse,
    polls: DataFrame,
    topic: Topic,
    pace: TriggerConfig | None = None,
) -> list[StreamingQuery]:
    """Start the producer, consumer and loader, each resuming from its own checkpoint.

    If `pace` is omitted, each stream uses its default trigger. If `pace` has no interval, each drains
    its input before the next starts, so the candles reflect all polls when this function returns.
    """
    stages = [
        partial(start_producer, warehouse, polls, topic),
        partial(start_consumer, warehouse, topic, "earliest"),
        partial(start_scheduled_load, warehouse),
    ]
    start_fns = [partial(start, pace=pace) if pace else start for start in stages]
    return start_streams(start_fns, wait=pace is not None and not pace.interval)
