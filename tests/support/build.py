"""Helpers for building small test tables from plain Python values."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import Warehouse, schemas
from quotemill.storage.spec import TableSpec

DAY = date(2024, 1, 2)


def at(time: str, day: date = DAY) -> datetime:
    """Return the UTC datetime for a time such as "14:30" on the given day."""
    return datetime.fromisoformat(f"{day}T{time}").replace(tzinfo=UTC)


def days(count: int, start: date = DAY) -> list[date]:
    """Return `count` consecutive calendar days beginning at `start`."""
    return [start + timedelta(days=offset) for offset in range(count)]


def to_date_key(day: date) -> int:
    """Convert a date to its YYYYMMDD surrogate key in the date dimension."""
    return int(f"{day:%Y%m%d}")


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the spec's non-lineage columns. Omitted values become null."""
    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema).drop_columns(list(spec.lineage))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the spec's non-lineage columns. Omitted values become null."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write(target: Warehouse | Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Write a table's seed data as Parquet to a warehouse or its root directory."""
    root = target.root.path if isinstance(target, Warehouse) else target
    pq.write_table(make_arrow_table(spec, rows), f"{root}/{spec.name}.parquet")


def append_delivery(warehouse: Warehouse, spec: TableSpec, *rows: dict) -> None:
    """Append rows to a journal as one delivery."""
    warehouse.journal(spec).append(make_df(warehouse.spark, spec, rows))


def write_dimensions(
    target: Warehouse | Path, symbols: Iterable[str], dates: Iterable[date]
):
    """Write the symbol and date dimensions, with symbol IDs starting at 1."""
    symbol_rows = [
        {"symbol_id": n, "symbol": symbol} for n, symbol in enumerate(symbols, 1)
    ]
    write(target, schemas.DIM_SYMBOL, symbol_rows)
    write(target, schemas.DIM_DATE, map(calendar_day, dates))


def write_closes(
    target: Warehouse | Path, closes: dict[str, Iterable], start: date = DAY
) -> None:
    """Write the dimensions and a price fact table with each symbol's closes on consecutive days."""
    series = {symbol: list(values) for symbol, values in closes.items()}
    dates = days(max(map(len, series.values())), start)
    write_dimensions(target, series, dates)
    prices = [
        make_fact_price(symbol_id, day, close, volume=1000)
        for symbol_id, values in enumerate(series.values(), 1)
        for day, close in zip(dates, values, strict=False)
    ]
    write(target, schemas.FACT_PRICE, prices)


def calendar_day(day: date) -> dict:
    """Build a date dimension row."""
    date_parts = {"year": day.year, "month": day.month, "day": day.day}
    return {"date_sk": to_date_key(day), "date_value": day, **date_parts}


def make_fact_price(symbol_id: int, day: date, close, **overrides) -> dict:
    """Build a price fact row."""
    keys = {"symbol_id": symbol_id, "date_sk": to_date_key(day), "date": day}
    return {**keys, "close": close, "load_ts": at("22:30", day), **overrides}


def make_staged_price(
    symbol: str, day: date, close, batch: str = "a", staged: str = "22:30"
) -> dict:
    """Build a price staging row."""
    load_metadata = {
        "batch_id": batch,
        "source": "test",
        "load_ts": at(staged, date(2024, 2, 1)),
    }
    return {"symbol": symbol, "date_value": day, "close": close, **load_metadata}


def make_bar_values(*values) -> dict:
    """Return open, high, low, close and volume values keyed by column name."""
    return dict(zip(schemas.OHLCV, values, strict=True))


def make_staged_bar(
    seq: int, time: str, values: tuple, symbol: str = "AAA", staged=None
) -> dict:
    """Build an intraday staging row, by default staged 70 seconds after the bar's start."""
    staged_at = staged or at(time) + timedelta(seconds=70)
    keys = {"seq": seq, "symbol": symbol, "ts_utc": at(time), "staged_at": staged_at}
    return keys | make_bar_values(*values)


def make_poll(poll_id: int, *bars: tuple, symbol: str = "AAA") -> dict:
    """Build a vendor poll row from bars given as (time, close) pairs."""
    bar_structs = [
        {"ts_utc": at(time), "close": close, "volume": 10.0} for time, close in bars
    ]
    polled_at = at("15:00") + timedelta(seconds=poll_id)
    return {
        "poll_id": poll_id,
        "polled_at": polled_at,
        "symbol": symbol,
        "bars": bar_structs,
    }
