"""CLI command to run a predefined query by name or list the available queries."""

import inspect
import textwrap
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import Any

from quotemill.cli.commands import (
    OUTPUT_OPTION,
    CommandRegistry,
    key_value_option,
    write_or_show,
    option,
)
from quotemill.queries import QUERIES
from quotemill.storage.warehouse import Warehouse

DATE_PARAMS = ("cutoff", "date_from", "date_to", "end", "start", "today", "trade_date")

# Parsers by parameter name. Unlisted parameters remain strings.
PARAM_PARSERS: dict[str, Callable[[str], Any]] = {
    **dict.fromkeys(DATE_PARAMS, date.fromisoformat),
    **dict.fromkeys(("symbols", "tickers"), lambda text: text.split(",")),
    "clock": datetime.fromisoformat,
    "batch_size": int,
}

commands = CommandRegistry()


class _DescribeAll(Action):
    """List the queries and exit. Like `--help`, this needs no warehouse or Spark session."""

    def __call__(self, parser: ArgumentParser, *_: Any) -> None:
        for name, query in QUERIES.items():
            print(f"{name}({', '.join(_map_params_to_arguments(query))})")
            print(textwrap.indent(inspect.getdoc(query), "    "), end="\n\n")
        parser.exit()


@commands.add(
    "query",
    option("name", "of the query", choices=QUERIES, metavar="name"),
    option(
        "--list",
        "describe every query and its parameters",
        action=_DescribeAll,
        nargs=0,
    ),
    key_value_option(
        "--set", "parameters, such as symbols=AAA,BRK.B date_from=2025-06-01"
    ),
    OUTPUT_OPTION,
)
def _query(warehouse: Warehouse, given: Namespace) -> None:
    """Run a predefined query without modifying the warehouse."""
    query = QUERIES[given.name]
    query_kwargs = _parse_query_arguments(query, dict(given.set))
    write_or_show(
        query(warehouse.spark, warehouse.root.path, **query_kwargs), given.output
    )


def _get_defaults(query: Callable) -> dict[str, Any]:
    optional_args = list(inspect.signature(query).parameters.values())[2:]
    return {arg.name: arg.default for arg in optional_args}


def _map_params_to_arguments(query: Callable) -> dict[str, str]:
    """Map each CLI parameter to the argument of that name, or the named tuple with that field."""
    return {
        param_name: arg_name
        for arg_name, default in _get_defaults(query).items()
        for param_name in getattr(default, "_fields", [arg_name])
    }


def _parse_query_arguments(
    query: Callable, raw_params: Mapping[str, str]
) -> dict[str, Any]:
    query_kwargs = _get_defaults(query)
    param_to_arg = _map_params_to_arguments(query)
    for name, raw_value in raw_params.items():
        if name not in param_to_arg:
            raise ValueError(
                f"{query.__name__} has no parameter {name}, only {list(param_to_arg)}."
            )
        value = PARAM_PARSERS.get(name, str)(raw_value)
        arg_name = param_to_arg[name]
        query_kwargs[arg_name] = (
            value
            if arg_name == name
            else query_kwargs[arg_name]._replace(**{name: value})
        )
    return query_kwargs
