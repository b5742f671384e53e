"""Command-line interface with one subcommand per job, for schedulers and operators."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.cli import jobs, models, queries, reports, streams
from quotemill.session import build_session
from quotemill.storage.warehouse import Warehouse

COMMANDS = (
    jobs.commands
    | streams.commands
    | queries.commands
    | reports.commands
    | models.commands
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        for option in options:
            subparser.add_argument(option.name, **option.settings)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = spark or build_session()
    warehouse = Warehouse(spark, args.warehouse, create=args.command == "setup")
    return COMMANDS[args.command].run(warehouse, args) or 0
