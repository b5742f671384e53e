"""Process a staging backlog as if every nightly and five-minute run had executed on schedule.

Runs aren't replayed individually. The only state passed between runs is the set of known symbols
and dates, so giving each an effective-from time lets any number of runs load in a single pass.
These times, the per-run metrics and the claimed deliveries are first persisted as a plan. An
interrupted job finishes its existing plan before creating a new one.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import date_key, date_of, floor_time, in_utc
from quotemill.loads import daily
from quotemill.loads.dimensions import load_dimensions
from quotemill.loads.intraday import upsert_in_load_order, loading, recover_last_load
from quotemill.marts.candles import refresh_candles
from quotemill.marts.returns import refresh_returns_if_stale
from quotemill.marts.views import with_symbol
from quotemill.operators.bars import CANDLE_MINUTES
from quotemill.operators.skew import skew_join_aggregate
from quotemill.operators.upsert import stored as stored_value
from quotemill.operators.upsert import upsert
from quotemill.plans.timetable import INTRADAY, NIGHTLY
from quotemill.schemas import (
    DIM_DATE,
    DIM_SYMBOL,
    FACT_INTRADAY,
    STAGING,
    STG_INTRADAY,
    STG_PRICE,
)
from quotemill.session import run_concurrently, materialize
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse

RUN_COUNT_COLUMNS = ("staged_rows", "dropped_rows")
TOTAL_COLUMNS = ("price_rows", "dividend_rows", "bar_rows", "candle_rows")
RUN_FIELDS = {"job": "string", "run_at": "timestamp"} | dict.fromkeys(
    RUN_COUNT_COLUMNS + TOTAL_COLUMNS, "bigint"
)

RUN_LOG = TableSpec("run_log", RUN_FIELDS, key=("job", "run_at"))
PLANNED_RUNS = TableSpec("planned_runs", RUN_FIELDS, key=("job", "run_at"))
# Dimension members that predate the plan have a null effective-from time.
PLANNED_SYMBOLS = TableSpec(
    "planned_symbols", {"symbol": "string", "symbol_from": "timestamp"}, key=("symbol",)
)
PLANNED_DATES = TableSpec(
    "planned_dates",
    {"day": "date", "date_sk": "bigint", "day_from": "timestamp"},
    key=("day",),
)


def catch_up(warehouse: Warehouse, clock: datetime | None = None) -> None:
    """Load all pending staged rows under their scheduled runs, and record the runs in `run_log`.

    Each run drops rows whose symbol or date had not been added by a nightly run at that time.
    Rejected batches are recorded in the load log. Afterwards both marts match a full rebuild.
    """
    _execute_plan(warehouse, in_utc(clock))
    _plan_runs(warehouse)
    _execute_plan(warehouse, in_utc(clock))
    refresh_fns = refresh_returns_if_stale, refresh_candles
    run_concurrently(
        warehouse.spark, *(partial(refresh, warehouse) for refresh in refresh_fns)
    )


def _plan_runs(warehouse: Warehouse) -> None:
    recover_last_load(warehouse)
    claims = {spec.name: warehouse.journal(spec).claim() for spec in STAGING}
    if not any(claim.deliveries for claim in claims.values()):
        return
    prices_df, dividends_df, bars_df = (claim.rows for claim in claims.values())
    _plan_dimension_members(warehouse, _assign_nightly_runs(prices_df))
    change_counts = run_concurrently(
        warehouse.spark,
        lambda: _count_daily_changes(
            warehouse, daily.PRICE_LOAD, prices_df, "price_rows"
        ),
        lambda: _count_daily_changes(
            warehouse, daily.DIVIDEND_LOAD, dividends_df, "dividend_rows"
        ),
        lambda: _count_intraday_changes(warehouse, bars_df),
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in RUN_COUNT_COLUMNS + TOTAL_COLUMNS
    ]
    runs_df = (
        reduce(union, sum(change_counts, []))
        .groupBy("run_at")
        .agg(F.max("job").alias("job"), *sums)
    )
    # The unpartitioned window is small: one row per scheduled run, after a baseline for existing data.
    running_totals = {
        name: F.sum(name).over(Window.orderBy("run_at")) for name in TOTAL_COLUMNS
    }
    metadata = {name: claim.deliveries for name, claim in claims.items()}
    warehouse.table(PLANNED_RUNS).replace(
        runs_df.withColumns(running_totals).dropna(), marks=metadata
    )


def _plan_dimension_members(warehouse: Warehouse, prices_df: DataFrame) -> None:
    def write_members(
        spec: TableSpec, existing_df: DataFrame, staged_df: DataFrame
    ) -> None:
        key = spec.key[0]
        first_runs_df = staged_df.groupBy(*existing_df.columns).agg(
            F.min("run_at").alias(f"{key}_from")
        )
        new_df = first_runs_df.join(existing_df, key, "left_anti")
        warehouse.table(spec).replace(
            new_df.unionByName(existing_df, allowMissingColumns=True)
        )

    dates_df = warehouse.read(DIM_DATE).selectExpr("date_value AS day", "date_sk")
    staged_dates_df = prices_df.withColumns(
        {"day": F.col("date_value"), "date_sk": date_key("date_value")}
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_members(
            PLANNED_SYMBOLS, warehouse.read(DIM_SYMBOL).select("symbol"), prices_df
        ),
        lambda: write_members(PLANNED_DATES, dates_df, staged_dates_df),
    )


def _count_daily_changes(
    warehouse: Warehouse,
    load_spec: daily.DailyLoadSpec,
    staged_df: DataFrame,
    total_col: str,
) -> list[DataFrame]:
    """Count staged rows, dropped rows and new fact rows (as `total_col`) per `run_at`."""
    keys = ["symbol", "date_sk"]
    flagged_df = _flag_known_rows(
        warehouse, _assign_nightly_runs(staged_df), load_spec.staged_date
    )
    counts_df = materialize(
        flagged_df.groupBy("run_at", "batch_id", "is_known", *keys).count()
    )
    rejected_df = (
        counts_df.filter("is_known AND count > 1").select("batch_id").distinct()
    )
    accepted_df = skew_join_aggregate(
        counts_df.filter("is_known"), rejected_df, ["batch_id"], "left_anti"
    )
    fact_df = warehouse.read(load_spec.fact)
    first_runs_df = _find_first_run_per_key(
        accepted_df, with_symbol(fact_df, warehouse.read(DIM_SYMBOL)), keys
    )
    return [
        _count_staged_and_dropped(counts_df, NIGHTLY.job),
        *_count_stored_and_new_rows(fact_df, first_runs_df, total_col),
    ]


def _count_intraday_changes(
    warehouse: Warehouse, staged_df: DataFrame
) -> list[DataFrame]:
    scheduled_df = staged_df.withColumn("run_at", INTRADAY.next_run("staged_at"))
    counts_df = _flag_known_rows(
        warehouse, scheduled_df.groupBy("run_at", "symbol").count()
    )
    fact_df = warehouse.read(FACT_INTRADAY)
    fact_with_symbol_df = with_symbol(fact_df, warehouse.read(DIM_SYMBOL))
    first_runs_df = _find_first_run_per_key(
        _flag_known_rows(warehouse, scheduled_df).filter("is_known"),
        fact_with_symbol_df,
        ["symbol", "ts_utc"],
    )
    return [
        _count_staged_and_dropped(counts_df, INTRADAY.job),
        fact_df.agg(F.count("*").alias("bar_rows")),
        _count_new_bars_and_candles(warehouse, first_runs_df),
    ]


def _count_new_bars_and_candles(
    warehouse: Warehouse, first_runs_df: DataFrame
) -> DataFrame:
    """Count new bars and new candles per `run_at` in a single pass."""
    candle_keys = ["symbol", "ts_5m"]
    grouping_cols = {
        "ts_5m": floor_time("ts_utc", CANDLE_MINUTES),
        "added_at": F.col("run_at"),
    }
    grouped = first_runs_df.withColumns(grouping_cols).groupingSets(
        [candle_keys, ["added_at"]], *candle_keys, "added_at"
    )
    dates_df = F.broadcast(warehouse.read(PLANNED_DATES))
    return (
        grouped.agg(_first_run_at(), F.count("*").alias("bars"))
        .join(dates_df, date_of("ts_5m") == F.col("day"), "left")
        .groupBy(F.greatest("run_at", "day_from").alias("run_at"))
        .agg(
            F.expr("sum(if(added_at IS NULL, 0, bars)) AS bar_rows"),
            F.count("day").alias("candle_rows"),
        )
    )


def _execute_plan(warehouse: Warehouse, clock: datetime) -> None:
    plan = warehouse.table(PLANNED_RUNS)
    run_log = warehouse.table(RUN_LOG)
    if run_log.marks.get(plan.spec.name, 0) == plan.version.number:
        return
    load_dimensions(
        warehouse, warehouse.journal(STG_PRICE).claim(plan.marks[STG_PRICE.name]).rows
    )

    def load_batches(load_spec: daily.DailyLoadSpec) -> None:
        with warehouse.journal(load_spec.staging).consuming(
            plan.marks[load_spec.staging.name]
        ) as claim:
            df = _flag_known_rows(
                warehouse, _assign_nightly_runs(claim.rows), load_spec.staged_date
            )
            # Null the symbol of unknown rows so the load drops and counts them, as their run would have.
            df = df.withColumn("symbol", F.when(F.col("is_known"), F.col("symbol")))
            daily.load_staged_rows(
                warehouse, load_spec, load_spec.staging.conform(df), clock
            )

    def load_bars() -> None:
        with loading(warehouse, plan.marks[STG_INTRADAY.name]) as load:
            scheduled_df = load.claim.rows.withColumn(
                "run_at", INTRADAY.next_run("staged_at")
            )
            known_df = _flag_known_rows(warehouse, scheduled_df).filter("is_known")
            upsert_in_load_order(
                load,
                known_df.withColumn("load_no", F.unix_seconds("run_at")),
                RUN_LOG.name,
            )

    daily_loads = (
        partial(load_batches, load_spec)
        for load_spec in (daily.PRICE_LOAD, daily.DIVIDEND_LOAD)
    )
    run_concurrently(warehouse.spark, *daily_loads, load_bars)
    summed_counts = {
        name: F.col(name) + stored_value(name) for name in RUN_COUNT_COLUMNS
    }
    run_log.replace(
        upsert(run_log.read(), plan.read(), run_log.spec.key, summed_counts),
        marks={plan.spec.name: plan.version.number},
        in_ranges=True,
    )


def _assign_nightly_runs(staged_df: DataFrame) -> DataFrame:
    runs_df = staged_df.groupBy("batch_id").agg(
        NIGHTLY.next_run(F.min("load_ts")).alias("run_at")
    )
    return skew_join_aggregate(staged_df, runs_df, ["batch_id"])


def _flag_known_rows(
    warehouse: Warehouse, df: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Add `is_known`: whether the symbol and optional `date_col` are in the dimensions at `run_at`."""
    symbols_df = warehouse.read(PLANNED_SYMBOLS).withColumn("has_symbol", F.lit(True))
    df = df.join(symbols_df, "symbol", "left")
    is_known = F.expr("has_symbol IS TRUE AND (symbol_from > run_at) IS NOT TRUE")
    if date_col:
        dates_df = warehouse.read(PLANNED_DATES).withColumnRenamed("day", date_col)
        df = df.join(F.broadcast(dates_df), date_col, "left")
        is_known &= F.expr("date_sk IS NOT NULL AND (day_from > run_at) IS NOT TRUE")
    return df.withColumn("is_known", is_known)


def _count_staged_and_dropped(counts_df: DataFrame, job: str) -> DataFrame:
    return counts_df.groupBy("run_at", F.lit(job).alias("job")).agg(
        F.expr("sum(count) AS staged_rows"),
        F.expr("sum(if(is_known, 0, count)) AS dropped_rows"),
    )


def _find_first_run_per_key(
    accepted_df: DataFrame, fact_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the first run that loads each key, or null for keys already in the fact table."""
    combined_df = accepted_df.select(*keys, "run_at").unionByName(
        fact_df.select(*keys), allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(_first_run_at())


def _first_run_at() -> Column:
    return F.when(F.count("run_at") == F.count("*"), F.min("run_at")).alias("run_at")


def _count_stored_and_new_rows(
    fact_df: DataFrame, first_runs_df: DataFrame, total_col: str
) -> list[DataFrame]:
    row_count = F.count("*").alias(total_col)
    return [
        fact_df.agg(row_count),
        first_runs_df.filter("run_at IS NOT NULL").groupBy("run_at").agg(row_count),
    ]
