"""Dashboard queries over the tables in `data_dir`. Date ranges are inclusive."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import defaults
from quotemill.dashboard import daily, live, pickers, publishing, slices
from quotemill.dashboard.selection import Selection
from quotemill.functions.symbols import Symbols, matches_symbols
from quotemill.marts import views
from quotemill.schemas import DIM_SYMBOL, DIMENSIONS, FACT_INTRADAY, FACT_PRICE
from quotemill.storage.warehouse import Warehouse

DEFAULT_SELECTION = Selection(
    date_from=defaults.REPORT_FROM, date_to=defaults.REPORT_TO
)


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all symbols in order, flagging those with prices and the three selected by default.

    Populates the symbol pickers. Symbols are sorted by Unicode code point, and the default
    selection is the first three symbols that have prices.
    """
    warehouse = Warehouse(spark, data_dir)
    return pickers.list_symbols(warehouse.read(DIM_SYMBOL), views.prices(warehouse))


def symbol_date_range(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return each symbol's date bounds and default range, plus the bounds across all symbols.

    Populates the date pickers. The default range is a symbol's last 180 days, or the 180 days up
    to `today` if it has no prices.
    """
    warehouse = Warehouse(spark, data_dir)
    return pickers.get_date_ranges(
        warehouse.read(DIM_SYMBOL), views.prices(warehouse), today
    )


def price_history(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected daily quotes, sorted by symbol, newest first.

    Feeds the symbol comparison chart. Values are returned as stored, and gaps aren't filled.
    """
    return daily.price_history(selection.prices(Warehouse(spark, data_dir)))


def dividend_history(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected dividends with chart marker labels, sorted by symbol, newest first.

    Feeds the dividend table on the single-symbol page.
    """
    return daily.build_dividend_history(selection.dividends(Warehouse(spark, data_dir)))


def dividend_close(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected dividends with their ex-date close, sorted by symbol, newest first.

    The close positions the dividend on the price chart. It is null if the ex-date has no close.
    """
    warehouse = Warehouse(spark, data_dir)
    return daily.join_dividends_with_close(
        selection.dividends(warehouse), selection.prices(warehouse)
    )


def volume_by_date(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selection's volume by date and symbol, with the total for each date.

    Produces one row per price record, for a stacked bar chart. Null volumes count as 0.
    """
    return daily.compute_stacked_volumes(selection.prices(Warehouse(spark, data_dir)))


def latest_metrics(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the latest close, price change, volume and date for each selected symbol.

    The change compares the last two quotes in the selection, so symbols with fewer than two are
    omitted. Labels are formatted for display.
    """
    return daily.latest_metrics(selection.prices(Warehouse(spark, data_dir)))


def latest_quotes(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the 20 most recent quotes for each selected symbol.

    Only quotes in the selected date range are ranked; `recency` is 1 for the latest.
    """
    return daily.get_latest_quotes(selection.prices(Warehouse(spark, data_dir)))


def returns_slice(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Filter the returns mart and add percent columns. Defaults to each symbol's last 180 days.

    The mart covers all history, so moving averages at the start of the range include earlier days.
    """
    return slices.get_returns_page(
        Warehouse(spark, data_dir), symbol, date_from, date_to
    )


def session_candles(
    spark: SparkSession,
    data_dir: str,
    trade_date: date = defaults.SESSION_DATE,
    symbol: str | None = None,
) -> DataFrame:
    """Return the five-minute candles for one trade date, sorted by symbol and time.

    Reads the candle mart, so the result is empty until the date exists in the date dimension.
    """
    return slices.get_candle_page(Warehouse(spark, data_dir), trade_date, symbol)


def latest_ticks(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = defaults.TICKS_CLOCK,
    symbols: Symbols = None,
) -> DataFrame:
    """Return each symbol's 50 most recent bars in the trailing 30 minutes.

    `recency` is 1 for the latest. The window has no upper bound, so it includes bars after `clock`.
    """
    bars = views.read_trailing_bars(Warehouse(spark, data_dir), clock)
    return live.latest_ticks(bars.filter(matches_symbols(symbols)))


def live_deltas(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = defaults.LIVE_CLOCK,
    symbols: Symbols = None,
) -> DataFrame:
    """Return bar-to-bar changes in the trailing 30 minutes, flagging each symbol's last ten bars.

    Only bars inside the window are compared, so each symbol's first bar has a null delta.
    """
    bars = views.read_trailing_bars(Warehouse(spark, data_dir), clock)
    return live.compute_deltas(bars.filter(matches_symbols(symbols)))


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    clock: datetime | None = defaults.TICKS_CLOCK,
) -> DataFrame:
    """Publish the returns, volume, quotes and ticks pages to a fork; return their common columns.

    There is one row per page, symbol and timestamp, with its `position` in the symbol's display
    order and the charted `value`. All four pages are computed from the same warehouse snapshot.
    """
    warehouse = Warehouse(spark, data_dir).fork(FACT_PRICE, FACT_INTRADAY, *DIMENSIONS)
    publishing.publish_pages(warehouse, selection, clock)
    return warehouse.read(publishing.PAGES_TABLE).select(*publishing.COMMON_PAGE_SCHEMA)
