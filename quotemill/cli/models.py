"""CLI commands for model training and inference."""

from argparse import Namespace
from datetime import date

from quotemill.cli.commands import OUTPUT_OPTION, CommandRegistry, write_or_show, option
from quotemill.marts import views
from quotemill.models import bad_ticks, clusters, garch, linear
from quotemill.models.forecasts import ALL_FORECASTS
from quotemill.schemas import STG_INTRADAY
from quotemill.storage.warehouse import Warehouse

FORECASTS = {forecast.name: forecast for forecast in ALL_FORECASTS}
CUTOFF_OPTION = option(
    "cutoff", "forecasts learn up to it, and are judged after", type=date.fromisoformat
)

commands = CommandRegistry()


@commands.add("train", CUTOFF_OPTION)
def _train(warehouse: Warehouse, given: Namespace) -> None:
    """Train all models on the fact tables and save them to the warehouse."""
    prices = views.prices(warehouse)
    for forecast in ALL_FORECASTS:
        linear.backtest(warehouse, forecast, prices, given.cutoff)
    clusters.cluster_symbols(warehouse, prices)
    garch.fit_garch(warehouse, prices)
    bad_ticks.fit_minute_profiles(warehouse)


@commands.add("forecast", option("model", "to apply", choices=FORECASTS), OUTPUT_OPTION)
def _forecast(warehouse: Warehouse, given: Namespace) -> None:
    """Generate a forecast for each symbol as of its latest price, using a saved model."""
    forecasts = linear.outlook(
        warehouse, FORECASTS[given.model], views.prices(warehouse)
    )
    write_or_show(forecasts, given.output)


@commands.add("flag-ticks", OUTPUT_OPTION)
def _flag_ticks(warehouse: Warehouse, given: Namespace) -> None:
    """List staged bars that the saved profiles flag as likely vendor errors."""
    write_or_show(
        bad_ticks.flag_bad_ticks(warehouse, warehouse.read(STG_INTRADAY)), given.output
    )
