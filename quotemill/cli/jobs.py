"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame

from quotemill.cli.commands import (
    CLOCK_OPTION,
    FORMAT_OPTION,
    CommandRegistry,
    flag,
    option,
    show,
)
from quotemill.loads import daily, staging
from quotemill.loads.intraday import DuplicateBarsError
from quotemill.marts.candles import refresh_candles
from quotemill.marts.returns import refresh_returns
from quotemill.plans import backfill, catch_up, corrections, end_of_day, intraday, setup
from quotemill.quality.revisions import record_close_versions
from quotemill.schemas import (
    DIM_SYMBOL,
    VENDOR_DAILY,
    VENDOR_DIVIDENDS,
    VENDOR_INTRADAY,
)
from quotemill.sources.files import read_table
from quotemill.sources.price_files import READ_OPTIONS, read_price_files
from quotemill.sources.vendor import Request, final_bars, of_active_symbols
from quotemill.storage.warehouse import Warehouse

PRICES_OPTION = option("--prices", "the vendor's daily frames", required=True)
DIVIDENDS_OPTION = option(
    "--dividends", "the vendor's payment histories", required=True
)
POLLS_OPTION = option("polls", "file or folder of the vendor's polls")
REQUEST_OPTIONS = (
    option("--tickers", "symbols to load (default: all)", nargs="+"),
    option("--start", "first date to load", type=date.fromisoformat),
    option(
        "--end", "prices stop before it, dividends include it", type=date.fromisoformat
    ),
)

commands = CommandRegistry()


@commands.add(
    "setup",
    option("--source", "folder whose tables fill the new warehouse"),
    CLOCK_OPTION,
)
def _setup(warehouse: Warehouse, given: Namespace) -> None:
    """Create the tables and marts."""
    source = Warehouse(warehouse.spark, given.source) if given.source else None
    setup.set_up_warehouse(warehouse.spark, given.warehouse, given.clock, source)
    show(setup.build_inventory(warehouse, given.clock))


@commands.add(
    "end-of-day",
    PRICES_OPTION,
    DIVIDENDS_OPTION,
    FORMAT_OPTION,
    *REQUEST_OPTIONS,
    CLOCK_OPTION,
)
def _end_of_day(warehouse: Warehouse, given: Namespace) -> None:
    """Load vendor prices and dividends, and refresh the marts."""
    raw_prices = read_table(warehouse.spark, VENDOR_DAILY, given.prices, given.format)
    raw_dividends = read_table(
        warehouse.spark, VENDOR_DIVIDENDS, given.dividends, given.format
    )
    load_log = end_of_day.run_end_of_day(
        warehouse, raw_prices, raw_dividends, _build_request(given), given.clock
    )
    _show_load_summary(load_log)


@commands.add(
    "dividends", DIVIDENDS_OPTION, FORMAT_OPTION, *REQUEST_OPTIONS, CLOCK_OPTION
)
def _dividends(warehouse: Warehouse, given: Namespace) -> None:
    """Load vendor dividends only."""
    raw_dividends = read_table(
        warehouse.spark, VENDOR_DIVIDENDS, given.dividends, given.format
    )
    _show_load_summary(
        end_of_day.run_dividend_load(
            warehouse, raw_dividends, _build_request(given), given.clock
        )
    )


@commands.add(
    "stage-files",
    option("files", "file or folder of the delivery"),
    option("file_format", "of its files", choices=READ_OPTIONS),
    *REQUEST_OPTIONS,
    CLOCK_OPTION,
)
def _stage_files(warehouse: Warehouse, given: Namespace) -> None:
    """Stage flat price files as one batch, to be loaded by `resume` or `correct`."""
    delivery = read_price_files(
        warehouse.spark, given.files, given.file_format, _build_request(given)
    )
    staged = staging.stage_price_files(warehouse, delivery, given.clock)
    print(staged.row_count(), "rows staged,", delivery.set_aside.count(), "set aside")


@commands.add("stage-bars", POLLS_OPTION, FORMAT_OPTION)
def _stage_bars(warehouse: Warehouse, given: Namespace) -> None:
    """Stage the latest version of each polled bar for the next load."""
    polls = read_table(warehouse.spark, VENDOR_INTRADAY, given.polls, given.format)
    bars = final_bars(of_active_symbols(polls, warehouse.read(DIM_SYMBOL)))
    print(staging.stage_polled_bars(warehouse, bars).row_count(), "rows staged")


@commands.add(
    "backfill",
    POLLS_OPTION,
    FORMAT_OPTION,
    option("--symbols", "to backfill (default: all)", nargs="+"),
    option("--since", "first bar time", type=datetime.fromisoformat),
    option("--until", "bars stop before it", type=datetime.fromisoformat),
)
def _backfill(warehouse: Warehouse, given: Namespace) -> None:
    """Backfill polled bars directly into the fact table and restate the affected candles."""
    polls = read_table(warehouse.spark, VENDOR_INTRADAY, given.polls, given.format)
    restated = backfill.run_backfill(
        warehouse, polls, given.symbols, given.since, given.until
    )
    print(restated.count(), "candles restated")


@commands.add("catch-up", CLOCK_OPTION)
def _catch_up(warehouse: Warehouse, given: Namespace) -> None:
    """Process the staging backlog by executing the missed nightly and five-minute runs."""
    catch_up.catch_up(warehouse, given.clock)
    show(warehouse.read(catch_up.RUN_LOG).orderBy("run_at", ascending=False))


@commands.add("record-history")
def _record_history(warehouse: Warehouse, given: Namespace) -> None:
    """Record the version history of staged closes before a load overwrites the stored values."""
    record_close_versions(warehouse)


@commands.add("resume", CLOCK_OPTION)
def _resume(warehouse: Warehouse, given: Namespace) -> None:
    """Resume nightly runs that stopped after staging."""
    _show_load_summary(end_of_day.finish_end_of_day(warehouse, given.clock))


@commands.add("correct", CLOCK_OPTION)
def _correct(warehouse: Warehouse, given: Namespace) -> None:
    """Apply staged prices as corrections, restating only the affected returns."""
    print(
        corrections.apply_corrections(warehouse, given.clock).count(), "rows restated"
    )


@commands.add(
    "intraday",
    flag("--strict", "refuse the load if a bar is repeated, instead of merging"),
    flag("--screen", "quarantine implausible bars first"),
)
def _intraday(warehouse: Warehouse, given: Namespace) -> int:
    """Load the staged bars once and restate their candles. Exit with 1 if the load is rejected."""
    try:
        intraday.run_intraday(warehouse, strict=given.strict, screen=given.screen)
    except DuplicateBarsError as error:
        print(error)
        show(error.conflicts)
        return 1
    return 0


@commands.add(
    "refresh", option("--zone", "of the candles' trade dates (default: as before)")
)
def _refresh(warehouse: Warehouse, given: Namespace) -> None:
    """Rebuild the returns and candle marts from the fact tables."""
    refresh_returns(warehouse)
    refresh_candles(warehouse, given.zone, whole=True)


def _build_request(given: Namespace) -> Request:
    return Request(given.tickers, given.start, given.end)


def _show_load_summary(load_log: DataFrame) -> None:
    count_cols = ("staged_rows", "dropped_rows", "inserted_rows", "updated_rows")
    show(
        load_log.groupBy("target", "status")
        .sum(*count_cols)
        .toDF("target", "status", *count_cols)
    )
    show(daily.refused(load_log).select("target", "status", "download_id", "batch_id"))
