"""Consume the tick topic into intraday staging."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.scan import chunk_evenly, prefix_scan, sum_before
from quotemill.schemas import STG_INTRADAY, TICK_MESSAGES
from quotemill.session import run_concurrently, materialize
from quotemill.sources.messages import decode_messages
from quotemill.sources.topic import StartingOffsets, Topic
from quotemill.storage.partitioning import by_utc_hour
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.runner import EVERY_FIVE_SECONDS, MicroBatch, TriggerConfig

MESSAGE_ID = ["msg_partition", "msg_offset"]
LAST_SEQ_KEY = "last_seq"

UNREADABLE_MESSAGES = TableSpec(
    "unreadable_messages", {**TICK_MESSAGES.fields, "fault": "string"}
)

# A redelivered message keeps its `sent_at`, so deduplication can skip earlier partitions.
RECEIVED_MESSAGES = TableSpec(
    "received_messages",
    {"msg_partition": "int", "msg_offset": "bigint", "sent_at": "timestamp"},
    key=tuple(MESSAGE_ID),
    partitioning=by_utc_hour("sent_at"),
)


def start_consumer(
    warehouse: Warehouse,
    topic: Topic,
    start: StartingOffsets = "latest",
    pace: TriggerConfig = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Ingest each message exactly once, staging valid bars and quarantining invalid messages as raw bytes.

    `start` applies only when there are no saved offsets. A bar's `staged_at` is its message's
    `sent_at`, so load assignment doesn't depend on when the consumer ran. `seq` increases globally
    across topic partitions and follows send order within a micro-batch.
    """
    staging = warehouse.journal(STG_INTRADAY)

    def process_batch(batch: MicroBatch) -> None:
        received_table = warehouse.table(RECEIVED_MESSAGES)
        min_sent_seconds, message_count = batch.rows.agg(
            F.unix_seconds(F.min("sent_at")), F.count("*")
        ).first()
        if min_sent_seconds is None or not batch.is_new_to(received_table):
            return
        since = datetime.fromtimestamp(min_sent_seconds, UTC)
        already_received = received_table.read_since(since).filter(
            F.col("sent_at") >= since
        )
        new_messages = batch.rows.dropDuplicates(MESSAGE_ID).join(
            already_received, MESSAGE_ID, "left_anti"
        )
        last_seq = received_table.marks.get(LAST_SEQ_KEY)
        if last_seq is None:
            last_seq = staging.history().agg(F.max("seq")).first()[0] or 0
        decoded = materialize(
            decode_messages(_assign_sequence_numbers(new_messages, last_seq))
        )
        bars = decoded.filter("fault IS NULL").withColumnRenamed("sent_at", "staged_at")
        invalid_messages = decoded.filter("fault IS NOT NULL")
        run_concurrently(
            warehouse.spark,
            lambda: staging.append(bars, batch.name),
            lambda: warehouse.journal(UNREADABLE_MESSAGES).append(
                invalid_messages, batch.name
            ),
        )
        received_table.append(
            decoded, marks={**batch.marks, LAST_SEQ_KEY: last_seq + message_count}
        )

    messages = topic.subscribe(
        start, runner.get_checkpoint_location(warehouse, "consumer"), pace.batch_size
    )
    return runner.start_stream(warehouse, "consumer", messages, process_batch, pace)


def _assign_sequence_numbers(messages: DataFrame, last_seq: int) -> DataFrame:
    order_cols = ["sent_at", "msg_offset", "msg_partition"]
    indexed = prefix_scan(
        chunk_evenly(messages, *order_cols),
        [],
        order_cols,
        earlier=sum_before(F.lit(1)),
    )
    return indexed.withColumn("seq", F.col("earlier") + last_seq + 1)
