"""Table definitions for the vendor feeds and the star schema they are loaded into."""

from quotemill.functions.numbers import CASH_TYPE, PRICE_TYPE
from quotemill.storage.partitioning import BY_MONTH_KEY, BY_YEAR_KEY, by_utc_hour
from quotemill.storage.spec import TableSpec

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
BAR_VALUES = {**dict.fromkeys(OHLC, PRICE_TYPE), "volume": "bigint"}
DAILY_VALUES = {**dict.fromkeys((*OHLC, "adj_close"), PRICE_TYPE), "volume": "bigint"}
CANDLE_VALUES = {f"{name}_5m": data_type for name, data_type in BAR_VALUES.items()}

VENDOR_DAILY = TableSpec(
    "vendor_daily",
    {
        "download_id": "bigint",
        "fetched_at": "timestamp",
        "ticker": "string",
        "date_value": "date",
        "cells": "array<struct<field: string, symbol: string, value: double>>",
    },
)

VENDOR_DIVIDENDS = TableSpec(
    "vendor_dividends",
    {
        "download_id": "bigint",
        "fetched_at": "timestamp",
        "symbol": "string",
        "payments": "array<struct<ex_time: string, amount: double>>",
    },
)

VENDOR_INTRADAY = TableSpec(
    "vendor_intraday",
    {
        "poll_id": "bigint",
        "polled_at": "timestamp",
        "symbol": "string",
        "bars": "array<struct<ts_utc: timestamp, "
        "open: double, high: double, low: double, close: double, volume: double>>",
    },
)

# For each symbol and date, the record with the highest `action_id` takes precedence.
CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    {
        "action_id": "bigint",
        "symbol": "string",
        "ex_date": "date",
        "split_ratio": PRICE_TYPE,
    },
)

TICK_MESSAGES = TableSpec(
    "tick_messages",
    {
        "msg_offset": "bigint",
        "msg_partition": "int",
        "sent_at": "timestamp",
        "msg_key": "binary",
        "msg_value": "binary",
    },
)

STG_PRICE = TableSpec(
    "stg_price",
    {
        "symbol": "string",
        "date_value": "date",
        **DAILY_VALUES,
        "batch_id": "string",
        "source": "string",
        "load_ts": "timestamp",
        "download_id": "bigint",
    },
    not_null=("symbol", "date_value", "batch_id", "source", "load_ts"),
    lineage=("download_id",),
)

STG_DIVIDEND = TableSpec(
    "stg_dividend",
    {
        "load_ts": "timestamp",
        "symbol": "string",
        "ex_date": "date",
        "dividend": CASH_TYPE,
        "source": "string",
        "batch_id": "string",
        "download_id": "bigint",
    },
    not_null=("load_ts", "symbol", "ex_date", "dividend", "source", "batch_id"),
    lineage=("download_id",),
)

# `seq` is the arrival order: the poll ID, or a sequence number assigned by the topic consumer.
STG_INTRADAY = TableSpec(
    "stg_price_intraday",
    {
        "seq": "bigint",
        "symbol": "string",
        "ts_utc": "timestamp",
        **BAR_VALUES,
        "staged_at": "timestamp",
        "msg_partition": "int",
        "msg_offset": "bigint",
    },
    not_null=("seq", "symbol", "ts_utc", "staged_at"),
    lineage=("msg_partition", "msg_offset"),
)

DIM_SYMBOL = TableSpec(
    "dim_symbol",
    {"symbol_id": "bigint", "symbol": "string", "name": "string"},
    key=("symbol",),
    id_column="symbol_id",
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_sk": "bigint",
        "date_value": "date",
        "year": "int",
        "month": "int",
        "day": "int",
    },
    key=("date_value",),
    id_column="date_sk",
)

FACT_PRICE = TableSpec(
    "fact_price",
    {
        "symbol_id": "bigint",
        "date_sk": "bigint",
        "date": "date",
        **DAILY_VALUES,
        "load_ts": "timestamp",
    },
    key=("symbol_id", "date_sk"),
    not_null=("date", "load_ts"),
    partitioning=BY_MONTH_KEY,
)

FACT_DIVIDEND = TableSpec(
    "fact_dividend",
    {
        "dividend_id": "bigint",
        "symbol_id": "bigint",
        "date_sk": "bigint",
        "ex_date": "date",
        "dividend": CASH_TYPE,
        "load_ts": "timestamp",
    },
    key=("symbol_id", "date_sk"),
    id_column="dividend_id",
    not_null=("ex_date", "dividend", "load_ts"),
    partitioning=BY_YEAR_KEY,
)

# A bar written by a stream records that stream (`feed`) and the load that wrote it (`load_no`).
FACT_INTRADAY = TableSpec(
    "fact_price_intraday_raw",
    {
        "intraday_id": "bigint",
        "symbol_id": "bigint",
        "ts_utc": "timestamp",
        **BAR_VALUES,
        "feed": "string",
        "load_no": "bigint",
    },
    key=("symbol_id", "ts_utc"),
    id_column="intraday_id",
    lineage=("feed", "load_no"),
    partitioning=by_utc_hour("ts_utc"),
)

RETURNS_MART = TableSpec(
    "mv_returns_daily",
    {
        "symbol_id": "bigint",
        "symbol": "string",
        "date_sk": "bigint",
        "trade_date": "date",
        "close": PRICE_TYPE,
        "adj_close": PRICE_TYPE,
        "daily_return": "double",
        "log_return": "double",
        "sma_20": "double",
        "sma_50": "double",
        "vol_20d_annualized": "double",
    },
    key=("symbol", "trade_date"),
    partitioning=BY_MONTH_KEY,
)

CANDLES_MART = TableSpec(
    "mv_intraday_ohlcv_5m",
    {
        "symbol_id": "bigint",
        "symbol": "string",
        "date_sk": "bigint",
        "trade_date": "date",
        "ts_5m": "timestamp",
        **CANDLE_VALUES,
    },
    key=("symbol", "ts_5m"),
    partitioning=by_utc_hour("ts_5m"),
)

STAGING = (STG_PRICE, STG_DIVIDEND, STG_INTRADAY)
DIMENSIONS = (DIM_SYMBOL, DIM_DATE)
FACTS = (FACT_PRICE, FACT_DIVIDEND, FACT_INTRADAY)
