"""Load new symbols and dates from staged prices into the insert-only dimensions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import date_key
from quotemill.operators.scan import chunk_evenly, prefix_scan, sum_before
from quotemill.schemas import DIM_DATE, DIM_SYMBOL, FACTS, STG_PRICE
from quotemill.session import run_concurrently, materialize_with_aggregate
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import CommitMetadata, Table
from quotemill.storage.warehouse import Warehouse

ISSUED_IDS_KEY = "issued_ids"


def load_symbols(warehouse: Warehouse, staged: DataFrame | None = None) -> None:
    """Insert new symbols, assigning sequential ids in symbol order after the last issued id.

    Symbols come from `staged` prices or, by default, deliveries the dimension has not consumed.
    """
    dimension = warehouse.table(DIM_SYMBOL)
    with _consume_new_values(warehouse, dimension, "symbol", staged) as new_symbols:
        new_symbols = chunk_evenly(new_symbols, "symbol")
        if new_symbols.isEmpty():
            return
        last_id, start_version = _get_last_symbol_id(warehouse, dimension)
        indexed = prefix_scan(
            new_symbols, keys=[], order=["symbol"], earlier=sum_before(F.lit(1))
        )
        new_columns = {"symbol_id": F.col("earlier") + last_id + 1, "name": F.lit(None)}
        id_state = (
            last_id + new_symbols.count(),
            start_version,
            dimension.version.number + 1,
        )
        dimension.append(
            indexed.withColumns(new_columns), marks={ISSUED_IDS_KEY: id_state}
        )


def load_dates(warehouse: Warehouse, staged: DataFrame | None = None) -> None:
    """Insert new dates from `staged` or unconsumed deliveries. Days with no prices are omitted."""
    dimension = warehouse.table(DIM_DATE)
    with _consume_new_values(warehouse, dimension, "date_value", staged) as new_dates:
        new_dates, count = materialize_with_aggregate(new_dates, F.count("*"))
        date_columns = {
            "date_sk": date_key("date_value"),
            "year": F.year("date_value"),
            "month": F.month("date_value"),
            "day": F.dayofmonth("date_value"),
        }
        if count:
            dimension.replace(
                dimension.read().unionByName(new_dates.withColumns(date_columns))
            )


def load_dimensions(warehouse: Warehouse, staged: DataFrame | None = None) -> None:
    """Load the symbol and date dimensions concurrently."""
    loads = [partial(load, warehouse, staged) for load in (load_symbols, load_dates)]
    run_concurrently(warehouse.spark, *loads)


def build_initial_metadata(
    read_table: Callable[[TableSpec], DataFrame],
) -> CommitMetadata:
    """Build commit metadata for a new symbol dimension so its first insert needs no fact scan."""
    return {ISSUED_IDS_KEY: (_get_max_symbol_id(read_table), 1, 1)}


def has_only_new_ids_since(dimension: Table, version: int) -> bool:
    """Return whether all symbols added after `version` got ids never before used in a fact."""
    _, start_version, end_version = dimension.marks.get(ISSUED_IDS_KEY, (0, 0, 0))
    return (
        dimension.version.number in (version, end_version) and start_version <= version
    )


def _get_last_symbol_id(warehouse: Warehouse, dimension: Table) -> tuple[int, int]:
    """Return the highest id in use and the version since which only this module added symbols.

    Both are stored in the dimension's commit metadata. The facts are scanned only after another
    writer commits, and then just once, so a new symbol never inherits a deleted symbol's history.
    """
    last_id, start_version, end_version = dimension.marks.get(
        ISSUED_IDS_KEY, (0, 0, None)
    )
    if end_version == dimension.version.number:
        return last_id, start_version
    return max(last_id, _get_max_symbol_id(warehouse.read)), dimension.version.number


def _get_max_symbol_id(read_table: Callable[[TableSpec], DataFrame]) -> int:
    ids = [read_table(spec).select("symbol_id") for spec in (DIM_SYMBOL, *FACTS)]
    return reduce(DataFrame.union, ids).agg(F.max("symbol_id")).first()[0] or 0


@contextmanager
def _consume_new_values(
    warehouse: Warehouse, dimension: Table, column: str, staged: DataFrame | None
) -> Iterator[DataFrame]:
    journal = warehouse.journal(STG_PRICE, reader=dimension.spec.name)
    with journal.consuming(among=None if staged is None else []) as pending:
        values = (pending.rows if staged is None else staged).select(column).distinct()
        yield values.join(dimension.read(), column, "left_anti")
