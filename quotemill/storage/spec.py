"""Table specifications: schema, constraints and physical layout."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time
from quotemill.storage.partitioning import Partitioning

# Placeholder partition value for unpartitioned tables.
UNPARTITIONED = "whole"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    `key` is the natural key and `id_column` the surrogate key; both are unique and non-nullable.
    `not_null` lists the other required columns. A table without a key is append-only.
    `lineage` columns record a row's source and are null when it is unknown.
    """

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...] = ()
    id_column: str | None = None
    not_null: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.fields.items())

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The column sets that have a uniqueness constraint."""
        keys = [self.key] if self.key else []
        return [*keys, (self.id_column,)] if self.id_column else keys

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [*(name for key in self.unique_keys for name in key), *self.not_null]

    @property
    def folder_columns(self) -> dict[str, Column]:
        """The partition column's name mapped to its expression; empty if unpartitioned."""
        return {self.partitioning.column: self.partition()} if self.partitioning else {}

    @property
    def file_order(self) -> list[str]:
        """The columns by which rows are sorted for writing."""
        return list(dict.fromkeys([*self.folder_columns, *self.key]))

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.partitioning.value() if self.partitioning else F.lit(UNPARTITIONED)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order. Missing lineage columns become null."""
        return self._typed(df, absent=set(self.lineage) - set(df.columns))

    def arrange(self, df: DataFrame, range_partitioned: bool = False) -> DataFrame:
        """Prepare `df` for writing: rebalance it by partition column and sort each task by key.

        Input that is already `range_partitioned` by `folder_columns` and the key is not shuffled.
        """
        if range_partitioned:
            derived_cols = [
                name for name in self.folder_columns if name not in self.fields
            ]
            typed = self._typed(df, absent=(), extra=derived_cols)
            return typed.sortWithinPartitions(*self.file_order)
        df = self.conform(df)
        if not self.partitioning:
            return df.hint("rebalance").sortWithinPartitions(*self.key)
        partition_col = self.partitioning.column
        ts_col = self.partitioning.time
        rebalance_cols = {partition_col: self.partition()}
        if ts_col:
            rebalance_cols["_hour"] = floor_time(ts_col, 60)
        rebalanced = (
            df.withColumns(rebalance_cols)
            .hint("rebalance", *rebalance_cols)
            .drop("_hour")
        )
        return rebalanced.sortWithinPartitions(partition_col, *self.key)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        return self._typed(spark.range(1), absent=self.fields).limit(0)

    def _typed(
        self, df: DataFrame, absent: Collection[str], extra: Collection[str] = ()
    ) -> DataFrame:
        exprs = {
            name: "NULL" if name in absent else f"`{name}`" for name in self.fields
        }
        return df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.fields.items()
            ],
            *extra,
        )
