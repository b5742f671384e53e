"""Streaming loaders for the intraday fact table. Their runs can be interleaved with the batch jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import floor_time
from quotemill.loads.intraday import upsert_in_load_order, upsert_latest_bars, loading
from quotemill.loads.staging import stage_polled_bars
from quotemill.marts.candles import refresh_candles
from quotemill.schemas import DIM_SYMBOL, STG_INTRADAY
from quotemill.sources.vendor import of_active_symbols, offered_bars
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import runner
from quotemill.streaming.runner import (
    EVERY_FIVE_MINUTES,
    EVERY_MINUTE,
    MicroBatch,
    TriggerConfig,
)

LOAD_MINUTES = 5

Publisher = Callable[[Warehouse], None]


def start_direct_load(
    warehouse: Warehouse, polls: DataFrame, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Stage each poll's last bar and upsert it into the fact table. The latest poll takes precedence."""

    def process_batch(batch: MicroBatch) -> None:
        symbols = warehouse.read(DIM_SYMBOL)
        stage_polled_bars(warehouse, of_active_symbols(batch.rows, symbols), batch.name)
        with loading(warehouse) as pending_load:
            upsert_latest_bars(pending_load, batch.stream)

    return runner.start_stream(
        warehouse, "direct_load", offered_bars(polls), process_batch, pace
    )


def start_scheduled_load(
    warehouse: Warehouse,
    pace: TriggerConfig = EVERY_FIVE_MINUTES,
    publishers: Sequence[Publisher] = (refresh_candles,),
    load_minutes: int = LOAD_MINUTES,
) -> StreamingQuery:
    """Upsert staged bars into the fact table and refresh downstream tables after each micro-batch.

    Rows staged in the same `load_minutes` tumbling window form one load, regardless of micro-batch
    boundaries, and late bars are never dropped. The `publishers` also run when there is no new data,
    because the time and the dimensions change independently of the feed. Deliveries are loaded in
    full, and only if no loader has already consumed them.
    """
    staging = warehouse.journal(STG_INTRADAY)
    load_no = F.unix_seconds(floor_time("staged_at", load_minutes))

    def process_batch(batch: MicroBatch) -> None:
        with loading(
            warehouse, list(map(staging.name_of, batch.delivery_paths()))
        ) as pending_load:
            if pending_load.claim.deliveries:
                with_load_no = pending_load.claim.rows.withColumn("load_no", load_no)
                upsert_in_load_order(pending_load, with_load_no, batch.stream)
        for publish in publishers:
            publish(warehouse)

    deliveries = staging.stream(pace.batch_size).select("delivery")
    stream_df = deliveries.unionByName(
        runner.ticks(warehouse.spark), allowMissingColumns=True
    )
    return runner.start_stream(
        warehouse, "scheduled_load", stream_df, process_batch, pace
    )
