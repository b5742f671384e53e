"""The tick topic, backed by a Kafka cluster or a directory of message files."""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import TICK_MESSAGES
from quotemill.storage.journal import Journal
from quotemill.storage.location import Location
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import Table

StartingOffsets = Literal["earliest", "latest"]

# Maps each message column to its Kafka source column.
KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "sent_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}
POLL_ID, POLLED_AT = "poll_id", "polled_at"
POLL_PARTITION = -1

SKIPPED_OFFSETS = TableSpec(
    "skipped_offsets",
    {"msg_partition": "int", "last_skipped": "bigint"},
    key=("msg_partition",),
)


class Topic(Protocol):
    """Publish/subscribe interface for messages with the `TICK_MESSAGES` schema."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish a batch of messages. Retries use the same `batch_name`."""

    def subscribe(
        self, start: StartingOffsets, checkpoint: Location, batch_size: int | None
    ) -> DataFrame:
        """Stream the messages. `start` applies only the first time a checkpoint is used."""


@dataclass(frozen=True)
class FolderTopic:
    """A journal-backed topic. Publishing is idempotent, and `batch_size` counts files."""

    journal: Journal

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append the messages to the journal as one delivery."""
        self.journal.append(messages, batch_name)

    def subscribe(
        self, start: StartingOffsets, checkpoint: Location, batch_size: int | None
    ) -> DataFrame:
        """Stream the messages from the starting offsets saved on the checkpoint's first run."""
        skipped_offsets = Table(SKIPPED_OFFSETS, checkpoint / SKIPPED_OFFSETS.name)
        start_marker = checkpoint / "start"
        if not start_marker.exists():
            if start == "latest":
                max_offset = F.max("msg_offset").alias("last_skipped")
                skipped_offsets.replace(
                    self.journal.history().groupBy("msg_partition").agg(max_offset)
                )
            start_marker.publish_text(start)
        messages = self.journal.stream(batch_size).drop("delivery")
        if start_marker.read_text() != "latest":
            return messages
        return (
            messages.join(skipped_offsets.read(), "msg_partition", "left")
            .filter("last_skipped IS NULL OR msg_offset > last_skipped")
            .select(*TICK_MESSAGES.fields)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `batch_size` counts messages.

    Publishing is at-least-once: an interrupted batch is resent in full. The consumer deduplicates
    the resent messages by poll id.
    """

    spark: SparkSession
    servers: str
    name: str

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Send each symbol's messages in order and wait for all replicas to acknowledge them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.linger.ms": "100",
            "kafka.client.id": batch_name,
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def subscribe(
        self, start: StartingOffsets, checkpoint: Location, batch_size: int | None
    ) -> DataFrame:
        """Stream the messages. Spark itself stores the starting offsets in the checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with each key in one task to preserve its order.

    Headers carry the poll's id and time, which are stable across retries, unlike Kafka's offset
    and timestamp.
    """
    header_values = {POLL_ID: F.col("msg_offset"), POLLED_AT: F.unix_micros("sent_at")}
    headers = [
        F.struct(
            F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in header_values.items()
    ]
    ordered = messages.repartition("msg_key").sortWithinPartitions("msg_offset")
    records = ordered.withColumn("headers", F.array(*headers))
    return records.selectExpr("msg_key AS key", "msg_value AS value", "headers")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages.

    Records with poll headers take their offset and timestamp from those headers and are assigned
    the synthetic `POLL_PARTITION`. Records from other producers keep Kafka's values.
    """

    def get_header(key: str) -> Column:
        first_match = F.get(F.filter("headers", lambda header: header["key"] == key), 0)
        return first_match["value"].cast("string").try_cast("bigint")

    poll_columns = {
        "msg_offset": get_header(POLL_ID),
        "msg_partition": F.lit(POLL_PARTITION),
        "sent_at": F.timestamp_micros(get_header(POLLED_AT)),
    }
    has_poll_headers = (
        get_header(POLL_ID).isNotNull() & get_header(POLLED_AT).isNotNull()
    )
    columns = {
        msg_name: F.col(kafka_name) for msg_name, kafka_name in KAFKA_COLUMNS.items()
    }
    for name, value in poll_columns.items():
        columns[name] = F.when(has_poll_headers, value).otherwise(columns[name])
    return records.select(*[value.alias(name) for name, value in columns.items()])
