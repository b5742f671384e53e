"""The candle mart: five-minute candles for dates present in the date dimension."""

from collections.abc import Collection
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.loads.dimensions import has_only_new_ids_since
from quotemill.operators.bars import CANDLE_MINUTES, candles
from quotemill.quality.rules import require_unique_steps
from quotemill.schemas import CANDLES_MART, DIMENSIONS, FACT_INTRADAY
from quotemill.storage.partitioning import expand_hour_partitions
from quotemill.storage.table import Table, get_table_versions
from quotemill.storage.warehouse import Warehouse


def build_candle_mart_rows(
    bars: DataFrame, symbols: DataFrame, dates: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Aggregate bars into candle mart rows. A candle's trade date is its start date in `zone`."""
    calendar = F.broadcast(dates.selectExpr("date_sk", "date_value AS trade_date"))
    return (
        candles(bars, "symbol_id")
        .withColumn("trade_date", date_of("ts_5m", zone))
        .join(calendar, "trade_date")
        .join(symbols, "symbol_id")
        .select(*CANDLES_MART.fields)
    )


def compute_candles(
    warehouse: Warehouse, zone: str = "UTC", hours: Collection[str] | None = None
) -> DataFrame:
    """Compute mart rows from the intraday fact, optionally only for the partitions in `hours`."""
    bars = warehouse.table(FACT_INTRADAY).read(hours)
    return build_candle_mart_rows(bars, *map(warehouse.read, DIMENSIONS), zone)


def candles_on(warehouse: Warehouse, trade_date: date) -> DataFrame:
    """Return the candles for one trade date, reading only that date's hourly partitions.

    If the mart does not exist, the candles are computed from the fact table.
    """
    mart = warehouse.table(CANDLES_MART)
    partitions = _get_hour_partitions([trade_date], mart.marks.get("zone", "UTC"))
    df = (
        mart.read(partitions)
        if mart.exists()
        else compute_candles(warehouse, hours=partitions)
    )
    return df.filter(F.col("trade_date") == trade_date)


def refresh_candles(
    warehouse: Warehouse, zone: str | None = None, *, whole: bool = False
) -> None:
    """Refresh the mart. Readers see the previous version until the new one passes validation.

    Only stale hourly partitions are recomputed, unless `whole` forces a full refresh. `zone`
    defaults to the mart's current time zone, which is initially UTC.
    """
    while True:
        # The nightly job and the intraday load both write this mart, so retry on commit conflicts.
        with suppress(FileExistsError):
            return _refresh(warehouse, zone, whole)


def _refresh(warehouse: Warehouse, zone: str | None, whole: bool) -> None:
    mart, *sources = map(warehouse.table, (CANDLES_MART, FACT_INTRADAY, *DIMENSIONS))
    fact, symbols, dates = sources
    zone = zone or mart.marks.get("zone", "UTC")
    metadata = {
        "zone": zone,
        "calendar": _serialize_calendar(mart, dates),
    } | get_table_versions(sources)
    is_comparable = zone == mart.marks.get("zone") and "calendar" in mart.marks
    stale_partitions = (
        _find_stale_partitions(mart, fact, symbols, metadata["calendar"])
        if is_comparable and not whole
        else None
    )
    if stale_partitions != []:
        df = build_candle_mart_rows(
            fact.read(stale_partitions), symbols.read(), dates.read(), zone
        )
        mart.replace(
            df, stale_partitions, marks=metadata, check=_require_unique_intervals
        )
    elif metadata != mart.marks:
        mart.append(CANDLES_MART.empty(warehouse.spark), marks=metadata)


def _require_unique_intervals(written: DataFrame) -> None:
    interval_no = F.floor(F.unix_seconds("ts_5m") / (60 * CANDLE_MINUTES))
    require_unique_steps(CANDLES_MART, written, interval_no)


def _serialize_calendar(mart: Table, dates: Table) -> str:
    """Serialize the dimension's dates and keys so that the next refresh can detect changes."""
    if "calendar" in mart.marks and mart.marks[dates.spec.name] == dates.version.number:
        return mart.marks["calendar"]
    date_rows = dates.read().select("date_value", "date_sk").dropna().collect()
    return " ".join(sorted(f"{day}={key}" for day, key in date_rows))


def _find_stale_partitions(
    mart: Table, fact: Table, symbols: Table, calendar: str
) -> list[str] | None:
    """Return the partitions that changes since the last refresh may affect, or None for all."""
    last_symbols_version = mart.marks[symbols.spec.name]
    partitions = fact.changed_since(mart.marks[fact.spec.name])
    if partitions is None:
        return None
    if not has_only_new_ids_since(symbols, last_symbols_version):
        if not symbols.only_appended_since(last_symbols_version):
            return None
        new_symbols = symbols.read_written_since(last_symbols_version)
        partitions += fact.partitions_of(
            fact.read().join(new_symbols, "symbol_id", "left_semi")
        )
    changed_entries = set(calendar.split()) ^ set(mart.marks["calendar"].split())
    changed_dates = [
        date.fromisoformat(entry.partition("=")[0]) for entry in changed_entries
    ]
    return sorted(
        {*partitions, *_get_hour_partitions(changed_dates, mart.marks["zone"])}
    )


def _get_hour_partitions(trade_dates: Collection[date], zone: str) -> list[str]:
    """Return the hourly partitions that may contain candles for the given trade dates.

    Non-UTC zones are padded by 24 hours on each side, which covers any UTC offset.
    """
    padding_hours = 0 if zone == "UTC" else 24
    start_hours = [CANDLES_MART.partitioning.number_at(day) for day in trade_dates]
    return expand_hour_partitions(start_hours, padding_hours, 23 + padding_hours)
