"""Upsert staged price and dividend batches into their fact tables.

Batches are ordered by their earliest `load_ts`, then by id. Instead of applying them sequentially,
the load takes each key from the latest batch containing it, so all batches load in a single pass.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.clock import in_utc
from quotemill.operators.upsert import stored
from quotemill.session import run_concurrently, materialize, materialize_with_aggregate
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = TableSpec(
    "load_log",
    {
        "target": "string",
        "batch_id": "string",
        "status": "string",
        "staged_rows": "bigint",
        "dropped_rows": "bigint",
        "inserted_rows": "bigint",
        "updated_rows": "bigint",
        "download_id": "bigint",
        "loaded_at": "timestamp",
    },
)


class DailyLoadSpec(NamedTuple):
    """Staging-to-fact mapping: the two tables, their date columns and the value columns to load."""

    staging: TableSpec
    fact: TableSpec
    staged_date: str
    fact_date: str
    values: tuple[str, ...]


PRICE_LOAD = DailyLoadSpec(
    schemas.STG_PRICE,
    schemas.FACT_PRICE,
    "date_value",
    "date",
    tuple(schemas.DAILY_VALUES),
)
DIVIDEND_LOAD = DailyLoadSpec(
    schemas.STG_DIVIDEND, schemas.FACT_DIVIDEND, "ex_date", "ex_date", ("dividend",)
)


def load_pending_batches(
    warehouse: Warehouse, spec: DailyLoadSpec, clock: datetime | None = None
) -> DataFrame:
    """Load all pending batches from staging and return their load log entries.

    Rows whose symbol or date is missing from the dimensions are dropped. If a batch's remaining
    rows contain duplicate keys, that entire batch is rejected; other batches still load.
    """
    with warehouse.journal(spec.staging).consuming() as pending:
        return load_staged_rows(warehouse, spec, pending.rows, in_utc(clock))


def load_batch(
    warehouse: Warehouse,
    spec: DailyLoadSpec,
    batch_id: str,
    clock: datetime | None = None,
) -> DataFrame:
    """Load one staged batch, even if already consumed, and return its load log entry."""
    staged = (
        warehouse.journal(spec.staging).history().filter(F.col("batch_id") == batch_id)
    )
    return load_staged_rows(warehouse, spec, staged, in_utc(clock))


def refused(load_log: DataFrame) -> DataFrame:
    """Return the load log entries for batches rejected because of duplicate keys."""
    return load_log.filter("status = 'refused'")


def load_staged_rows(
    warehouse: Warehouse, spec: DailyLoadSpec, staged: DataFrame, clock: datetime
) -> DataFrame:
    """Load the batches in `staged` and return their load log entries."""
    fact = warehouse.table(spec.fact)
    aggregated = materialize(_aggregate_staged_rows(warehouse, spec, staged))
    batches, n_rejected = materialize_with_aggregate(
        _summarize_batches(aggregated), F.count_if("is_refused")
    )
    if n_rejected:
        logger.warning(
            "%s refuses %d batches; see %s.", spec.fact.name, n_rejected, LOAD_LOG.name
        )
    latest, partitions = fact.pin(_get_latest_per_key(spec, aggregated, batches))
    log_entries = _count_inserts_and_updates(
        batches, latest, fact.read(partitions)
    ).withColumns({"target": F.lit(spec.fact.name), "loaded_at": F.lit(clock)})
    changes = latest.withColumn("load_ts", F.lit(clock))
    _, log_entries = run_concurrently(
        warehouse.spark,
        lambda: fact.upsert(
            changes, partitions, on_match={spec.fact_date: stored(spec.fact_date)}
        ),
        lambda: materialize(log_entries),
    )
    return warehouse.journal(LOAD_LOG).append(log_entries)


def _aggregate_staged_rows(
    warehouse: Warehouse, spec: DailyLoadSpec, staged: DataFrame
) -> DataFrame:
    """Group rows by batch, symbol and date, count them as `copies` and look up surrogate keys."""
    symbols = warehouse.read(schemas.DIM_SYMBOL).select("symbol", "symbol_id")
    dates = warehouse.read(schemas.DIM_DATE).withColumnRenamed(
        "date_value", spec.fact_date
    )
    return (
        staged.groupBy(
            "batch_id", "symbol", F.col(spec.staged_date).alias(spec.fact_date)
        )
        .agg(
            F.count("*").alias("copies"),
            *[
                F.min(name).alias(name)
                for name in ("load_ts", "download_id", *spec.values)
            ],
        )
        .join(symbols, "symbol", "left")
        .join(
            F.broadcast(dates.select(spec.fact_date, "date_sk")), spec.fact_date, "left"
        )
        .withColumn("is_known", F.isnotnull("symbol_id") & F.isnotnull("date_sk"))
    )


def _summarize_batches(aggregated: DataFrame) -> DataFrame:
    is_known = F.col("is_known")
    row_count = F.col("copies")
    return aggregated.groupBy("batch_id").agg(
        F.min("load_ts").alias("first_staged"),
        F.min("download_id").alias("download_id"),
        F.sum(row_count).alias("staged_rows"),
        F.sum(F.when(is_known, 0).otherwise(row_count)).alias("dropped_rows"),
        F.bool_or(is_known & (row_count > 1)).alias("is_refused"),
    )


def _get_latest_per_key(
    spec: DailyLoadSpec, aggregated: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return each key's values from its latest accepted batch, and the id of its earliest one."""
    batch_order = F.struct("first_staged", "batch_id")
    accepted = batches.filter("NOT is_refused").select("batch_id", "first_staged")
    return (
        aggregated.filter("is_known")
        .join(accepted, "batch_id")
        .groupBy(*spec.fact.key, spec.fact_date)
        .agg(
            F.max_by(F.struct(*spec.values), batch_order).alias("latest"),
            F.min(batch_order).batch_id.alias("first_batch_id"),
        )
        .select(*spec.fact.key, spec.fact_date, "latest.*", "first_batch_id")
    )


def _count_inserts_and_updates(
    batches: DataFrame, latest: DataFrame, existing: DataFrame
) -> DataFrame:
    """Count inserts and updates per batch. Only the first batch to load a new key inserts it."""
    inserts = (
        latest.join(existing, ["symbol_id", "date_sk"], "left_anti")
        .groupBy(F.col("first_batch_id").alias("batch_id"))
        .count()
    )
    is_rejected = F.col("is_refused")
    inserted = F.zeroifnull("count")
    updated = F.col("staged_rows") - F.col("dropped_rows") - inserted
    return batches.join(inserts, "batch_id", "left").withColumns(
        {
            "status": F.when(is_rejected, "refused").otherwise("loaded"),
            "inserted_rows": inserted,
            "updated_rows": F.when(is_rejected, 0).otherwise(updated),
        }
    )
