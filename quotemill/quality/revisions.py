"""Change tracking for values that upserts overwrite: daily closes and published candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time
from quotemill.functions.numbers import PRICE_TYPE
from quotemill.loads.intraday import BAR_KEY, with_symbol_id
from quotemill.marts.views import with_dimensions, with_symbol
from quotemill.operators.bars import (
    CANDLE_MINUTES,
    merge_duplicate_bars,
    build_ohlcv_aggregates,
)
from quotemill.operators.scan import (
    chunk_evenly,
    max_before,
    min_after,
    prefix_scan,
    sum_before,
)
from quotemill.schemas import DIMENSIONS, FACT_PRICE, OHLCV, STG_PRICE
from quotemill.session import materialize
from quotemill.storage.partitioning import by_days
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

CLOSE_HISTORY = TableSpec(
    "close_history",
    {
        "symbol": "string",
        "date_value": "date",
        "version": "int",
        "close": PRICE_TYPE,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "batch_id": "string",
    },
    key=("symbol", "date_value", "version"),
    partitioning=by_days("date_value", 91),
)

PRICE_KEY = ["symbol", "date_value"]
# A stored price has a null `batch_id`, so it sorts before prices staged at the same time.
OBSERVATION_COLUMNS = ["valid_from", "batch_id", "close"]


def build_close_versions(observations: DataFrame) -> DataFrame:
    """Collapse consecutive equal closes into SCD Type 2 versions for each symbol and date.

    A price can be staged any number of times, so its observations are scanned in chunks.
    """
    deduplicated = observations.select(*PRICE_KEY, *OBSERVATION_COLUMNS).distinct()
    chunks = chunk_evenly(deduplicated, *deduplicated.columns)
    with_previous = prefix_scan(
        chunks,
        PRICE_KEY,
        OBSERVATION_COLUMNS,
        previous=max_before(F.struct(*OBSERVATION_COLUMNS)),
    )
    changes = with_previous.filter(
        "previous IS NULL OR NOT close <=> previous.close"
    ).drop("previous")
    numbered = prefix_scan(
        materialize(changes),
        PRICE_KEY,
        OBSERVATION_COLUMNS,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(F.col("valid_from")),
    )
    return CLOSE_HISTORY.conform(numbered.withColumn("version", F.col("earlier") + 1))


def record_close_versions(warehouse: Warehouse) -> None:
    """Upsert the staged closes, and the stored closes they will replace, into the history table.

    Run this before each load. It is idempotent.
    """
    history = warehouse.table(CLOSE_HISTORY)
    staged = warehouse.read(STG_PRICE).withColumnRenamed("load_ts", "valid_from")
    fact = warehouse.read(FACT_PRICE).withColumnRenamed("load_ts", "valid_from")
    stored = with_dimensions(fact, *map(warehouse.read, DIMENSIONS))
    existing = history.read().unionByName(stored, allowMissingColumns=True)
    affected = existing.join(
        staged.select(*PRICE_KEY).distinct(), PRICE_KEY, "left_semi"
    )
    history.upsert(
        build_close_versions(staged.unionByName(affected, allowMissingColumns=True))
    )


def find_restated_candles(
    staged: DataFrame, bars: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Find candles of the stored `bars` that `staged` would change, with old and new values."""
    candle_key = ["symbol_id", "ts_5m"]
    candle_start = floor_time("ts_utc", CANDLE_MINUTES).alias("ts_5m")
    incoming = with_symbol_id(merge_duplicate_bars(staged, BAR_KEY), symbols)
    old = F.struct(*OHLCV).alias("old")
    new = F.struct(*OHLCV).alias("new")
    joined = bars.select("symbol_id", "ts_utc", old).join(
        incoming.select("symbol_id", "ts_utc", new), ["symbol_id", "ts_utc"], "full"
    )
    before_aggs = build_ohlcv_aggregates(
        F.when(F.isnotnull("old"), F.col("ts_utc")), "_5m", F.col("old")
    )
    after_aggs = build_ohlcv_aggregates("ts_utc", "_5m", F.coalesce("new", "old"))
    changed = (
        joined.groupBy("symbol_id", candle_start)
        .agg(
            F.count("old").alias("stored_bars"),
            F.struct(*before_aggs).alias("before"),
            F.struct(*after_aggs).alias("after"),
        )
        .filter("stored_bars > 0 AND before != after")
        .selectExpr(
            *candle_key,
            "after.*",
            "before.close_5m AS old_close_5m",
            "before.volume_5m AS old_volume_5m",
        )
    )
    return with_symbol(changed, symbols)
