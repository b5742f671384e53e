"""In-process notifications of new table versions."""

from collections.abc import Callable, Collection
from threading import RLock

from pyspark.sql import SparkSession

from quotemill.storage.location import Location

_lock = RLock()
_subscribers: dict[tuple[SparkSession, str], tuple[set[str], Callable[[], object]]] = {}


def subscribe(
    spark: SparkSession,
    name: str,
    tables: Collection[Location],
    update: Callable[[], object],
) -> None:
    """Call `update` now and after each write to the tables, until the session reuses `name`."""
    with _lock:
        _subscribers[spark, name] = {table.path for table in tables}, update
        update()


def notify(table: Location) -> None:
    """Call a table's subscribers serially, so that the last callback sees the latest write."""
    with _lock:
        for (spark, _), (paths, update) in list(_subscribers.items()):
            if table.path in paths and spark.sparkContext is table.spark.sparkContext:
                update()
