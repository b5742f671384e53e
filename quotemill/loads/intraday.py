"""Upsert staged one-minute bars into the intraday fact table.

Incoming bars fully overwrite existing ones regardless of age, and bars with unknown symbols are
dropped. Deduplication runs before the symbol lookup, so a hot key adds only one row to that join.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import add_present
from quotemill.operators.bars import merge_duplicate_bars
from quotemill.operators.ranking import last_row_per_group
from quotemill.operators.upsert import (
    STRIPE_COLUMN,
    repartition_by_stripe,
    keep_stored_when,
    stored,
)
from quotemill.quality.quarantine import screen_bars
from quotemill.schemas import DIM_SYMBOL, FACT_INTRADAY, OHLCV, STG_INTRADAY
from quotemill.session import materialize
from quotemill.storage.journal import PendingBatch
from quotemill.storage.table import Table
from quotemill.storage.warehouse import Warehouse

BAR_KEY = ("symbol", "ts_utc")
LOADED_DELIVERIES_KEY = "loaded_deliveries"

# Per-column functions for merging two partial aggregates of the same bar.
MERGE_FUNCTIONS = {
    "open": F.greatest,
    "high": F.greatest,
    "low": F.least,
    "close": F.greatest,
    "volume": add_present,
}


class DuplicateBarsError(ValueError):
    """Raised when a strict load finds duplicates. `conflicts` has one row per duplicate key."""

    def __init__(self, conflicts: DataFrame):
        super().__init__(
            "Intraday staging holds a bar more than once, so nothing was loaded."
        )
        self.conflicts = conflicts


class IntradayLoad(NamedTuple):
    """An in-progress load: the fact table, a symbol snapshot from its start and the staged rows."""

    fact: Table
    symbols: DataFrame
    claim: PendingBatch

    def write(
        self,
        bars: DataFrame,
        on_match: Mapping[str, Column] | None = None,
        latest_by: str | None = None,
    ) -> None:
        """Upsert one row per bar, rewriting only hourly partitions with bars for known symbols.

        If `latest_by` is set, a bar may have one row per value of that column, and the highest is
        kept. This deduplication reuses the shuffle and sort that assign ids to the bars.
        """
        changes = with_symbol_id(bars, self.symbols)
        key = self.fact.spec.key
        if latest_by:
            changes = last_row_per_group(
                repartition_by_stripe(changes, key),
                [STRIPE_COLUMN, *key],
                latest_by,
                by_sorting=True,
            )
        self.fact.upsert(
            changes,
            on_match=on_match,
            marks={LOADED_DELIVERIES_KEY: self.claim.deliveries},
        )


@contextmanager
def loading(
    warehouse: Warehouse, among: Collection[str] | None = None
) -> Iterator[IntradayLoad]:
    """Yield a load of pending deliveries, limited to `among` if set, and consume them on success.

    All loaders use this context manager, so each staged row loads exactly once whichever runs next.
    """
    fact = recover_last_load(warehouse)
    with warehouse.journal(STG_INTRADAY).consuming(among) as pending:
        yield IntradayLoad(fact, warehouse.read(DIM_SYMBOL), pending)


def recover_last_load(warehouse: Warehouse) -> Table:
    """Open the fact table and mark its last load as consumed, in case the loader stopped early.

    A load's deliveries are recorded in the fact's metadata in the same commit as their rows.
    """
    fact = warehouse.table(FACT_INTRADAY)
    warehouse.journal(STG_INTRADAY).mark_consumed(
        fact.marks.get(LOADED_DELIVERIES_KEY, [])
    )
    return fact


def load_pending_bars(
    warehouse: Warehouse, *, strict: bool = False, screen: bool = False
) -> None:
    """Consume all pending rows from intraday staging in a single load.

    Rows with the same symbol and timestamp are merged. With `strict`, they instead fail the load,
    leaving the fact and staging tables unchanged. With `screen`, implausible bars are quarantined.
    """
    with loading(warehouse) as load:
        pending = load.claim
        staged = (
            screen_bars(warehouse, pending.rows, pending.name).sound
            if screen
            else pending.rows
        )
        if strict:
            _require_unique_bars(load.fact, staged, load.symbols)
        load.write(
            staged.select(*BAR_KEY, *OHLCV)
            if strict
            else merge_duplicate_bars(staged, BAR_KEY)
        )


def upsert_latest_bars(load: IntradayLoad, feed: str) -> None:
    """Upsert rows from the stream `feed`, keeping the row with the highest `seq` for each bar.

    That `seq` is stored in the fact table, so out-of-order and redelivered rows are safe.
    """
    latest = last_row_per_group(
        load.claim.rows.selectExpr(*BAR_KEY, *OHLCV, "seq AS load_no"),
        BAR_KEY,
        "load_no",
    )
    is_outdated = _stored_load_no(feed) > F.col("load_no")
    on_match = keep_stored_when(is_outdated, [*OHLCV, "load_no"])
    load.write(latest.withColumn("feed", F.lit(feed)), on_match)


def upsert_in_load_order(load: IntradayLoad, bars: DataFrame, feed: str) -> None:
    """Upsert rows from `feed` in one pass, as if they were loaded sequentially by `load_no`.

    A bar's rows with the same `load_no` are merged, and a higher `load_no` overwrites a lower one.
    The fact table stores each bar's `load_no`, so loads may arrive in parts and out of order.
    """
    merged = merge_duplicate_bars(bars, [*BAR_KEY, "load_no"])
    stored_load_no = _stored_load_no(feed)
    incoming_load_no = F.col("load_no")
    on_match = {
        name: F.when(stored_load_no > incoming_load_no, stored(name))
        .when(stored_load_no == incoming_load_no, merge(stored(name), F.col(name)))
        .otherwise(F.col(name))
        for name, merge in (MERGE_FUNCTIONS | {"load_no": F.greatest}).items()
    }
    load.write(merged.withColumn("feed", F.lit(feed)), on_match, latest_by="load_no")


def with_symbol_id(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replace `symbol` with `symbol_id`, dropping bars with unknown symbols."""
    return bars.join(symbols.select("symbol", "symbol_id"), "symbol").drop("symbol")


def _stored_load_no(feed: str) -> Column:
    """Return the stored bar's `load_no`, or null if it came from another feed.

    Load numbers are not comparable across feeds, so bars from other feeds are overwritten.
    """
    return F.when(stored("feed") == feed, stored("load_no"))


def _require_unique_bars(fact: Table, staged: DataFrame, symbols: DataFrame) -> None:
    duplicates = materialize(
        staged.groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter("staged_rows > 1")
        .join(symbols, "symbol")
        .select("symbol_id", *BAR_KEY, "staged_rows", "first_seq", "last_seq")
    )
    if partitions := fact.partitions_of(duplicates):
        conflicts = duplicates.join(fact.read(partitions), list(fact.spec.key), "left")
        is_stored = F.isnotnull("intraday_id").alias("is_stored")
        raise DuplicateBarsError(conflicts.select(*duplicates.columns, is_stored))
