"""Create a warehouse, either empty or populated from another warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.loads.dimensions import build_initial_metadata
from quotemill.marts.candles import refresh_candles
from quotemill.marts.catalog import register_marts
from quotemill.marts.returns import refresh_returns
from quotemill.quality.rules import require_valid
from quotemill.schemas import DIM_SYMBOL, DIMENSIONS, FACTS, STAGING
from quotemill.session import run_concurrently
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

LAYERS = {"staging": STAGING, "dimension": DIMENSIONS, "fact": FACTS}


def set_up_warehouse(
    spark: SparkSession,
    path: str,
    clock: datetime | None = None,
    source: Warehouse | None = None,
) -> Warehouse:
    """Create the tables at `path`, copying from `source` if given, then build and register the marts.

    Nothing is written unless all tables pass validation. Existing tables are skipped, so rerunning
    the setup neither loses nor duplicates rows.
    """
    read = source.read if source else lambda spec: spec.empty(spark)
    table_specs = [spec for specs in LAYERS.values() for spec in specs]
    require_valid((spec, read(spec)) for spec in table_specs)
    warehouse = Warehouse(spark, path, create=True)
    run_concurrently(
        spark, *[partial(_create_table, warehouse, spec, read) for spec in table_specs]
    )
    run_concurrently(
        spark, lambda: refresh_returns(warehouse), lambda: refresh_candles(warehouse)
    )
    register_marts(warehouse, clock)
    return warehouse


def build_inventory(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Return the layer and row count of every table and mart."""
    objects = [
        (spec.name, layer, warehouse.read(spec))
        for layer in LAYERS
        for spec in LAYERS[layer]
    ]
    objects += [
        (name, "mart", df) for name, df in register_marts(warehouse, clock).items()
    ]
    count_dfs = [
        df.agg(
            F.lit(name).alias("object_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name, layer, df in objects
    ]
    return reduce(DataFrame.union, count_dfs)


def _create_table(
    warehouse: Warehouse, spec: TableSpec, read: Callable[[TableSpec], DataFrame]
) -> None:
    if warehouse.has(spec):
        return
    if spec.key:
        metadata = build_initial_metadata(read) if spec is DIM_SYMBOL else None
        warehouse.table(spec).replace(read(spec), marks=metadata)
    else:
        warehouse.journal(spec).append(read(spec))
