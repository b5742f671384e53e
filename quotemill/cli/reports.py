"""CLI commands for ad hoc SQL, data quality checks and retention reports."""

from argparse import Namespace

from quotemill.cli.commands import (
    CLOCK_OPTION,
    OUTPUT_OPTION,
    CommandRegistry,
    key_value_option,
    write_or_show,
    option,
)
from quotemill.marts.catalog import query_marts
from quotemill.quality.rules import check_warehouse, summarize_violations
from quotemill.storage.warehouse import Warehouse

BIND_OPTION = key_value_option("--bind", "named parameters")

commands = CommandRegistry()


@commands.add(
    "sql",
    option("statement", "SQL over the marts"),
    BIND_OPTION,
    CLOCK_OPTION,
    OUTPUT_OPTION,
)
def _sql(warehouse: Warehouse, given: Namespace) -> None:
    """Run a SQL query against the marts."""
    write_or_show(
        query_marts(warehouse, given.statement, dict(given.bind), given.clock),
        given.output,
    )


@commands.add("check")
def _check(warehouse: Warehouse, given: Namespace) -> int:
    """Run data quality checks on the staging and fact tables. Exit with 1 if any table fails."""
    results = sorted(summarize_violations(check_warehouse(warehouse.read)).collect())
    for result in results:
        print(
            result.table_name,
            "passed" if result.passed else "failed",
            *result.broken_rules
        )
    return 0 if all(result.passed for result in results) else 1


@commands.add("expendable")
def _expendable(warehouse: Warehouse, given: Namespace) -> None:
    """List the superseded versions and consumed batches eligible for retention cleanup."""
    for path in warehouse.expendable_paths():
        print(path)
