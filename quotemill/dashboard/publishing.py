"""Compute four dashboard pages from one warehouse snapshot and publish them to a single table."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.dashboard import daily, live, slices
from quotemill.dashboard.selection import Selection
from quotemill.functions.clock import SECONDS_PER_DAY
from quotemill.functions.symbols import Symbols, matches_symbols
from quotemill.marts import views
from quotemill.marts.returns import compute_returns
from quotemill.schemas import DAILY_VALUES, DIMENSIONS, FACT_INTRADAY, FACT_PRICE, OHLCV
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

RETURN_METRICS = (
    *("daily_return", "log_return", "sma_20", "sma_50", "vol_20d_annualized"),
    *("daily_return_pct", "vol_20d_pct"),
)
PAGE_COLUMNS = {
    "returns": ("symbol", "trade_date", "close", "adj_close", *RETURN_METRICS),
    "volume": ("trade_date", "symbol", "volume", "date_volume"),
    "quotes": ("symbol", "trade_date", "recency", *DAILY_VALUES),
    "ticks": ("symbol", "ts_utc", "recency", *OHLCV),
}
# Shared by all pages. `position` is the per-symbol display order; `value` is the charted metric.
COMMON_PAGE_SCHEMA = {
    "page": "string",
    "symbol": "string",
    "row_time": "timestamp",
    "position": "int",
    "value": "double",
}
PAGES_TABLE = TableSpec(
    "dashboard_pages",
    {
        **COMMON_PAGE_SCHEMA,
        "trade_date": "date",
        "ts_utc": "timestamp",
        "recency": "int",
        **DAILY_VALUES,
        "date_volume": "bigint",
        **dict.fromkeys(RETURN_METRICS, "double"),
    },
    key=("page", "symbol", "position"),
)


def publish_pages(
    warehouse: Warehouse,
    selection: Selection = Selection(),
    clock: datetime | None = None,
) -> None:
    """Atomically replace all four pages, reading from a snapshot isolated from concurrent loads.

    The selected dates bound the volume and quotes pages. The returns page shows each symbol's last
    180 days, and the ticks page shows the trailing window as of `clock`.
    """
    snapshot = warehouse.snapshot(FACT_PRICE, FACT_INTRADAY, *DIMENSIONS)
    prices = selection.prices(snapshot)
    symbol_filter = matches_symbols(selection.symbols)
    midnight_utc = F.timestamp_seconds(
        F.unix_date("trade_date").cast("bigint") * SECONDS_PER_DAY
    )
    date_rank = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = slices.get_returns_between(
        compute_returns(snapshot).filter(symbol_filter)
    )
    ticks = live.latest_ticks(
        views.read_trailing_bars(snapshot, clock).filter(symbol_filter)
    )
    pages = [
        _with_page_columns("returns", returns, midnight_utc, date_rank, "daily_return"),
        _with_page_columns(
            "volume",
            daily.compute_stacked_volumes(prices),
            midnight_utc,
            date_rank,
            "volume",
        ),
        _with_page_columns(
            "quotes",
            daily.get_latest_quotes(prices),
            midnight_utc,
            F.col("recency"),
            "close",
        ),
        _with_page_columns("ticks", ticks, F.col("ts_utc"), F.col("recency"), "close"),
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    warehouse.table(PAGES_TABLE).replace(reduce(union, pages))


def read_page(warehouse: Warehouse, page: str, symbols: Symbols = None) -> DataFrame:
    """Read a published page in display order: by date for the volume page, otherwise by symbol."""
    page_df = warehouse.read(PAGES_TABLE).filter(
        (F.col("page") == page) & matches_symbols(symbols)
    )
    sort_cols = ("trade_date", "symbol") if page == "volume" else ("symbol", "position")
    return page_df.orderBy(*sort_cols).select(*PAGE_COLUMNS[page])


def _with_page_columns(
    page: str, df: DataFrame, row_time: Column, position: Column, value_col: str
) -> DataFrame:
    chart_value = F.col(value_col).cast("double")
    common_cols = {
        "page": F.lit(page),
        "row_time": row_time,
        "position": position,
        "value": chart_value,
    }
    return df.withColumns(common_cols)
