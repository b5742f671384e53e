"""Append vendor data to the staging tables."""

import secrets
import time
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import in_utc
from quotemill.schemas import STG_DIVIDEND, STG_INTRADAY, STG_PRICE
from quotemill.session import run_concurrently
from quotemill.sources.price_files import Delivery
from quotemill.sources.vendor import Dividends
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

VENDOR = "quote_vendor"

REJECTED_DIVIDENDS = TableSpec(
    "set_aside_dividends",
    {
        "download_id": "bigint",
        "symbol": "string",
        "ex_time": "string",
        "amount": "double",
        "reason": "string",
        "batch_id": "string",
        "load_ts": "timestamp",
    },
)

REJECTED_PRICES = TableSpec(
    "set_aside_prices",
    {
        "line": "string",
        "reason": "string",
        "batch_id": "string",
        "load_ts": "timestamp",
    },
)


class StagingResult(NamedTuple):
    """The rows appended to staging by a single call."""

    rows: DataFrame

    def row_count(self) -> int:
        """Return the number of rows written."""
        return self.rows.count()

    def batch_ids(self) -> DataFrame:
        """Return the batch id of each price or dividend download."""
        return self.rows.select("download_id", "batch_id").distinct()


def stage_prices(
    warehouse: Warehouse,
    prices: DataFrame,
    clock: datetime | None = None,
    source: str = VENDOR,
) -> StagingResult:
    """Stage prices as one new batch per `download_id`, or a single batch without that column."""
    if "download_id" not in prices.columns:
        prices = prices.withColumn("download_id", F.lit(None).cast("bigint"))
    return StagingResult(
        warehouse.journal(STG_PRICE).append(
            prices.withColumns(_build_audit_columns(clock, source))
        )
    )


def stage_price_files(
    warehouse: Warehouse,
    delivery: Delivery,
    clock: datetime | None = None,
    source: str = VENDOR,
) -> StagingResult:
    """Stage a delivery's prices as one new batch and write malformed lines to the reject table."""
    audit_columns = _build_audit_columns(clock, source)
    null_id = F.lit(None).cast("bigint")
    prices, rejected = (df.withColumn("download_id", null_id) for df in delivery)
    warehouse.journal(REJECTED_PRICES).append(rejected.withColumns(audit_columns))
    return StagingResult(
        warehouse.journal(STG_PRICE).append(prices.withColumns(audit_columns))
    )


def stage_dividends(
    warehouse: Warehouse,
    dividends: Dividends,
    clock: datetime | None = None,
    source: str = VENDOR,
) -> StagingResult:
    """Stage valid dividends as one new batch per download; write the rest to the reject table."""
    audit_columns = _build_audit_columns(clock, source)
    valid, rejected = (df.withColumns(audit_columns) for df in dividends)
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.journal(STG_DIVIDEND).append(valid),
        lambda: warehouse.journal(REJECTED_DIVIDENDS).append(rejected),
    )
    return StagingResult(staged)


def stage_polled_bars(
    warehouse: Warehouse, bars: DataFrame, name: str | None = None
) -> StagingResult:
    """Stage polled intraday bars, using the poll id as `seq` and the poll time as `staged_at`."""
    renamed = bars.withColumnsRenamed({"poll_id": "seq", "polled_at": "staged_at"})
    return StagingResult(warehouse.journal(STG_INTRADAY).append(renamed, name))


def generate_batch_id(download_id: Column) -> Column:
    """Generate one UUID per download, unique to this call.

    The UUID encodes the call time, random bits and the download id. Batches with the same load
    timestamp therefore sort in download order, and task retries produce the same ids.
    """
    prefix = f"{time.time_ns() // 1_000_000:011x}{secrets.randbits(12):03x}"
    unsigned_id = download_id.bitwiseXOR(F.lit(-(2**63)))
    hex_id = F.format_string("%016x", unsigned_id)
    return F.concat(
        F.lit(f"{prefix[:8]}-{prefix[8:12]}-4{prefix[12:]}"),
        hex_id.substr(1, 1),
        F.lit("-8"),
        hex_id.substr(2, 3),
        F.lit("-"),
        hex_id.substr(5, 12),
    )


def _build_audit_columns(clock: datetime | None, source: str) -> dict[str, Column]:
    return {
        "batch_id": generate_batch_id(F.zeroifnull("download_id")),
        "source": F.lit(source),
        "load_ts": F.lit(in_utc(clock)),
    }
