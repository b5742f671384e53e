"""Publish bars from vendor polls to the tick topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.ranking import last_row_per_group
from quotemill.operators.scan import chunk_evenly, max_before, prefix_scan
from quotemill.schemas import DIM_SYMBOL
from quotemill.session import materialize
from quotemill.sources.messages import encode_bars
from quotemill.sources.topic import Topic
from quotemill.sources.vendor import of_active_symbols, offered_bars
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.runner import (
    EVERY_MINUTE,
    MicroBatch,
    TriggerConfig,
    start_ordered_stream,
)

LAST_SENT = TableSpec(
    "last_sent_bars",
    {"symbol": "string", "poll_id": "bigint", "ts_utc": "timestamp"},
    ("symbol",),
)


def start_producer(
    warehouse: Warehouse,
    polls: DataFrame,
    topic: Topic,
    pace: TriggerConfig = EVERY_MINUTE,
) -> StreamingQuery:
    """Publish each poll's last bar for active symbols, skipping consecutive duplicate timestamps.

    A skipped bar has the same timestamp as the symbol's last published bar, so it is enough to compare
    each polled bar with its predecessor. Timestamps t1, t1, t2, t1 are published as t1, t2, t1.
    """

    def process_batch(batch: MicroBatch) -> None:
        last_sent_table = warehouse.table(LAST_SENT)
        if not batch.is_new_to(last_sent_table):
            return
        polled_bars = of_active_symbols(
            offered_bars(batch.rows), warehouse.read(DIM_SYMBOL)
        )
        chunked = chunk_evenly(
            polled_bars.unionByName(last_sent_table.read(), allowMissingColumns=True),
            "symbol",
            "poll_id",
        )
        with_previous = prefix_scan(
            chunked,
            ["symbol"],
            ["poll_id"],
            previous=max_before(F.struct("poll_id", "ts_utc")),
        )
        new_bars = with_previous.filter(
            "polled_at IS NOT NULL AND NOT ts_utc <=> previous.ts_utc"
        )
        topic.publish(encode_bars(materialize(new_bars)), batch.name)
        latest_per_symbol = last_row_per_group(
            chunked.select(*LAST_SENT.fields), ["symbol"], "poll_id"
        )
        last_sent_table.replace(latest_per_symbol, marks=batch.marks)

    return start_ordered_stream(
        warehouse, "producer", polls, "poll_id", process_batch, pace
    )
