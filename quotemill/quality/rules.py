"""Checks for not-null, unique and foreign-key constraints, which Parquet doesn't enforce."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.storage.spec import TableSpec


class IntegrityError(ValueError):
    """Raised when rows violate a table constraint. The rows are not published."""


class TableRules(NamedTuple):
    """The constraints that a table's rows must satisfy to load cleanly.

    `symbol` is the foreign key to the symbol dimension. `date` pairs the foreign key to the date
    dimension with the column it references. The key and `required` columns must not be null.
    Violating a `tolerated` rule doesn't block the load, which inserts, merges or drops such rows.
    """

    table: TableSpec
    key: tuple[str, ...]
    symbol: str
    date: tuple[str, str] | None = None
    required: tuple[str, ...] = ()
    tolerated: tuple[str, ...] = ()


WAREHOUSE_RULES = (
    TableRules(
        schemas.STG_PRICE,
        key=("batch_id", "symbol", "date_value"),
        symbol="symbol",
        date=("date_value", "date_value"),
        tolerated=("date_known", "symbol_known"),
    ),
    TableRules(
        schemas.STG_DIVIDEND,
        key=("batch_id", "symbol", "ex_date"),
        symbol="symbol",
        date=("ex_date", "date_value"),
        required=("dividend",),
        tolerated=("date_known", "symbol_known"),
    ),
    TableRules(
        schemas.STG_INTRADAY,
        key=("symbol", "ts_utc"),
        symbol="symbol",
        tolerated=("unique", "symbol_known"),
    ),
    TableRules(
        schemas.FACT_PRICE,
        key=schemas.FACT_PRICE.key,
        symbol="symbol_id",
        date=("date_sk", "date_sk"),
    ),
    TableRules(
        schemas.FACT_DIVIDEND,
        key=schemas.FACT_DIVIDEND.key,
        symbol="symbol_id",
        date=("date_sk", "date_sk"),
        required=("dividend",),
    ),
    TableRules(
        schemas.FACT_INTRADAY, key=schemas.FACT_INTRADAY.key, symbol="symbol_id"
    ),
)


def count_violations(
    rules: TableRules, df: DataFrame, symbols: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count the rows that violate each rule in a single scan, returning one row per rule.

    Rows are aggregated per symbol before joining the symbol dimension, to avoid join skew.
    """
    row_count = F.col("copies")
    per_key = df.groupBy(*rules.key).agg(
        F.count("*").alias("copies"),
        F.count_if(_any_null([*rules.key, *rules.required])).alias("not_null"),
    )
    violations = {"not_null": F.col("not_null"), "unique": row_count - 1}
    if rules.date:
        foreign_key, dimension_key = rules.date
        calendar = F.broadcast(dates.select(F.col(dimension_key).alias("known_date")))
        per_key = per_key.join(
            calendar, F.col(foreign_key) == F.col("known_date"), "left"
        )
        violations["date_known"] = F.when(F.isnull("known_date"), row_count)
    per_symbol = (
        per_key.groupBy(rules.symbol)
        .agg(
            F.sum(row_count).alias("copies"),
            *[F.sum(n).alias(rule) for rule, n in violations.items()],
        )
        .join(
            symbols.select(rules.symbol, F.lit(True).alias("is_known")),
            rules.symbol,
            "left",
        )
        .withColumn("symbol_known", F.when(F.isnull("is_known"), row_count))
    )
    rule_names = [*violations, "symbol_known"]
    totals = per_symbol.agg(
        F.lit(rules.table.name).alias("table_name"),
        F.zeroifnull(F.sum(row_count)).alias("checked_rows"),
        *[F.zeroifnull(F.sum(rule)).alias(rule) for rule in rule_names],
    )
    return totals.unpivot(
        ["table_name", "checked_rows"], rule_names, "rule", "violations"
    ).select("table_name", "rule", "checked_rows", "violations")


def check_warehouse(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Count rule violations in all staging and fact tables, loading each one with `read`."""
    symbols = read(schemas.DIM_SYMBOL)
    dates = read(schemas.DIM_DATE)
    counts = [
        count_violations(r, read(r.table), symbols, dates) for r in WAREHOUSE_RULES
    ]
    return reduce(DataFrame.union, counts)


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Summarize each table as a `passed` flag, blocking `broken_rules` and `tolerated_rules`."""
    tolerated_rules = [
        f"{r.table.name}.{rule}" for r in WAREHOUSE_RULES for rule in r.tolerated
    ]
    is_tolerated = F.concat_ws(".", "table_name", "rule").isin(tolerated_rules)

    def collect_violated_rules(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition & (F.col("violations") > 0), F.col("rule")))
        )

    return violations.groupBy("table_name").agg(
        (F.size(collect_violated_rules(~is_tolerated)) == 0).alias("passed"),
        collect_violated_rules(~is_tolerated).alias("broken_rules"),
        collect_violated_rules(is_tolerated).alias("tolerated_rules"),
    )


def require_valid(tables: Iterable[tuple[TableSpec, DataFrame]]) -> None:
    """Raise `IntegrityError` if any table violates its declared not-null or unique constraints."""
    checks = []
    for spec, df in tables:
        null_message = f"{spec.name} has a null in ({', '.join(spec.required)})"
        checks.append(
            df.filter(_any_null(spec.required)).select(
                F.lit(null_message).alias("fault")
            )
        )
        for key in spec.unique_keys:
            duplicates = df.groupBy(*key).count().filter("count > 1")
            checks.append(
                duplicates.select(F.lit(f"{spec.name} repeats ({', '.join(key)})"))
            )
    errors = reduce(DataFrame.union, checks).agg(F.collect_set("fault")).first()[0]
    if errors:
        raise IntegrityError("; ".join(sorted(errors)))


def require_unique_steps(spec: TableSpec, df: DataFrame, step: Column) -> None:
    """Raise `IntegrityError` unless every (symbol, `step`) key is non-null and unique.

    `step` is the integer index of a day or interval. Each row sets its step's bit in a 64-bit
    bitmap, so duplicates leave fewer set bits than rows. The check is exact, but shuffles only the
    bitmaps instead of every key.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(step, F.lit(64)).cast("int")
    )
    bitmap_counts = df.groupBy("symbol", F.floor(step / 64)).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(bit)).alias("steps")
    )
    if bitmap_counts.filter("symbol IS NULL OR NOT rows <=> steps").count():
        raise IntegrityError(
            f"{spec.name} repeats or lacks a key ({', '.join(spec.key)})"
        )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns), F.lit(False))
