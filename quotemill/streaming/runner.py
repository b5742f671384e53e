"""Helpers for running restart-safe foreachBatch streaming queries."""

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.schemas import STG_INTRADAY
from quotemill.storage.location import Location
from quotemill.storage.records import RecordStore
from quotemill.storage.table import CommitMetadata, Table
from quotemill.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class TriggerConfig(NamedTuple):
    """A stream's trigger interval and maximum number of files or messages per micro-batch.

    Without an `interval`, such as "60 seconds", the stream processes all available data and stops.
    Ordered streams fail on out-of-order input unless `warn_only` is set.
    """

    interval: str | None = None
    batch_size: int | None = None
    warn_only: bool = False


class OutOfOrderError(ValueError):
    """Raised when incoming rows sort before rows that have already been processed."""


AVAILABLE_NOW = TriggerConfig()
EVERY_MINUTE = TriggerConfig("60 seconds")
EVERY_FIVE_MINUTES = TriggerConfig("5 minutes")
EVERY_FIVE_SECONDS = TriggerConfig("5 seconds")


class MicroBatch(NamedTuple):
    """A streaming micro-batch. On restart, the last batch is replayed with the same number."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def name(self) -> str:
        """The idempotency key for journal appends. A journal accepts each name only once."""
        return f"{self.stream}-{self.number:012d}"

    @property
    def marks(self) -> CommitMetadata:
        """The commit metadata to attach to a write that must be applied only once."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch's `marks` have not yet been committed to the table."""
        return table.marks.get(self.stream, -1) < self.number

    def delivery_paths(self) -> list[str]:
        """Return the sorted paths of the journal deliveries this batch was read from."""
        paths = F.array_distinct(F.flatten(F.collect_set("delivery")))
        return sorted(self.rows.agg(paths).first()[0])


def get_checkpoint_location(warehouse: Warehouse, name: str) -> Location:
    """Return the stream's checkpoint location, alongside its output tables."""
    return warehouse.root / "_checkpoints" / name


def read_staged_bars_stream(warehouse: Warehouse, pace: TriggerConfig) -> DataFrame:
    """Read the intraday staging journal as a stream."""
    return warehouse.journal(STG_INTRADAY).stream(pace.batch_size).drop("delivery")


def ticks(spark: SparkSession) -> DataFrame:
    """Return a stream with one `tick` per trigger, for work that must run even without input."""
    rate_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_df.selectExpr("value AS tick")


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    step: Callable[[MicroBatch], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start or resume the stream `name`, which calls `step` for each micro-batch of `rows`."""
    checkpoint = get_checkpoint_location(warehouse, name)
    # Batch IDs restart at 0 with a new checkpoint, so use a unique stream ID to avoid collisions.
    stream_id_file = checkpoint / "identity"
    if not stream_id_file.exists():
        stream_id_file.publish_text(f"{name}-{uuid.uuid4().hex[:12]}")
    stream_id = stream_id_file.read_text()
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        rows.writeStream.queryName(stream_id)
        .foreachBatch(
            lambda batch_df, batch_id: step(MicroBatch(batch_df, stream_id, batch_id))
        )
        .option("checkpointLocation", (checkpoint / "progress").path)
        .trigger(**trigger)
        .start()
    )


def start_streams(
    start_fns: Sequence[Callable[[], StreamingQuery]], wait: bool
) -> list[StreamingQuery]:
    """Start the streams, stopping all of them on failure. With `wait`, run them sequentially."""
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
            if wait:
                queries[-1].awaitTermination()
        on_failure.pop_all()
    return queries


def start_ordered_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    order_col: str,
    step: Callable[[MicroBatch], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Like `start_stream`, but check that `order_col` never decreases across micro-batches.

    Files within a journal delivery are unordered, so each delivery is processed in full in the
    first micro-batch that contains any of its rows. Plain file sources keep their batch boundaries.
    """
    checkpoint = get_checkpoint_location(warehouse, name)

    def process_ordered_batch(batch: MicroBatch) -> None:
        if "delivery" in rows.columns:
            batch = batch._replace(
                rows=_read_unprocessed_deliveries(batch, checkpoint / "taken")
            )
        batch_min, batch_max = batch.rows.agg(
            F.min(order_col), F.max(order_col)
        ).first()
        if batch_min is None:
            return
        progress_store = RecordStore(checkpoint / "reached")
        version, (last_batch_id, high_water_mark) = progress_store.latest(
            default=(-1, batch_min)
        )
        if last_batch_id < batch.number:
            if batch_min < high_water_mark:
                message = f"{name} got {order_col} {batch_min} after {high_water_mark}."
                if not pace.warn_only:
                    raise OutOfOrderError(message)
                logger.warning(message)
            progress_store.publish(
                version + 1, (batch.number, max(high_water_mark, batch_max))
            )
        step(batch)

    return start_stream(warehouse, name, rows, process_ordered_batch, pace)


def start_staged_bars_stream(
    warehouse: Warehouse,
    name: str,
    step: Callable[[MicroBatch], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a stream over the intraday staging journal, ordered by `seq`."""
    stream_df = warehouse.journal(STG_INTRADAY).stream(pace.batch_size)
    return start_ordered_stream(warehouse, name, stream_df, "seq", step, pace)


def _read_unprocessed_deliveries(batch: MicroBatch, claims_dir: Location) -> DataFrame:
    """Read this batch's deliveries in full, skipping any claimed by an earlier micro-batch."""

    def try_claim(path: str) -> bool:
        claim_file = (
            claims_dir / uuid.uuid5(uuid.NAMESPACE_URL, path.rpartition("/")[2]).hex
        )
        if not claim_file.exists():
            claim_file.publish_text(str(batch.number))
        return int(claim_file.read_text()) == batch.number

    df = batch.rows.drop("delivery")
    paths = list(filter(try_claim, batch.delivery_paths()))
    return (
        claims_dir.spark.read.schema(df.schema).parquet(*paths)
        if paths
        else df.limit(0)
    )
