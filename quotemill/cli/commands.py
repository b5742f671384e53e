"""Shared CLI helpers for defining options, registering commands and printing results."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.storage.warehouse import Warehouse

CommandHandler = Callable[[Warehouse, Namespace], int | None]

MAX_DISPLAY_ROWS = 100


class Option(NamedTuple):
    """An argument's name and its `argparse` settings."""

    name: str
    settings: dict


class Command(NamedTuple):
    """A command's handler and options. The handler returns an exit code, or None for success."""

    run: CommandHandler
    options: Sequence[Option]


class CommandRegistry(dict[str, Command]):
    """Registry of commands, keyed by name."""

    def add(
        self, name: str, *options: Option
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command, using its docstring as the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self[name] = Command(handler, options)
            return handler

        return register


def option(name: str, description: str, **settings) -> Option:
    """Define an argument with its help text."""
    return Option(name, {"help": description, **settings})


def flag(name: str, description: str) -> Option:
    """Define a boolean flag."""
    return option(name, description, action="store_true")


def key_value_option(name: str, description: str) -> Option:
    """Define an option that parses one or more NAME=VALUE arguments into key-value pairs."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return option(
        name,
        description,
        nargs="+",
        default=[],
        type=parse_key_value,
        metavar="NAME=VALUE",
    )


def show(df: DataFrame) -> None:
    """Print up to `MAX_DISPLAY_ROWS` rows, with a note if there are more."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write `df` to a new Parquet directory, or print its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        show(df)


OUTPUT_OPTION = option(
    "--output", "new Parquet folder for the whole result (default: print its start)"
)
CLOCK_OPTION = option(
    "--clock", "time of the run (default: now)", type=datetime.fromisoformat
)
FORMAT_OPTION = option(
    "--format", "of the vendor's files", default="parquet", choices=["parquet", "json"]
)
