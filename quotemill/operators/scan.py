"""Running aggregates over sequences too long for a single task.

A window function sorts all rows of a key in one task. `prefix_scan` instead evaluates the window
within each chunk of a key's rows, then combines it with a one-row aggregate of each other chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.session import materialize

CHUNK_COLUMN = "_chunk"
MAX_CHUNK_ROWS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value` over the rows preceding or following the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum over following rows, which is 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a max over preceding rows. Acts as `lag` for a struct starting with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a min over following rows. Acts as `lead` for a struct starting with the sort key."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def chunk_evenly(df: DataFrame, *order: str) -> DataFrame:
    """Sort by `order` and split into chunks of at most `MAX_CHUNK_ROWS` rows, regardless of skew.

    A sort samples its partition bounds, so the result is materialized to keep chunks stable on reuse.
    """
    row_id = F.monotonically_increasing_id()
    return materialize(chunk_by(df.orderBy(*order), row_id - row_id % MAX_CHUNK_ROWS))


def chunk_by(df: DataFrame, chunk_id: Column) -> DataFrame:
    """Assign chunks by an expression that is non-decreasing in sort order, such as the hour."""
    return df.withColumn(CHUNK_COLUMN, chunk_id)


def prefix_scan(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by the non-null `keys` and sorted by `order`.

    `chunked_df` must come from `chunk_evenly` or `chunk_by`. The result keeps its chunk column, so
    it can be scanned again.
    """
    chunk_keys = [*keys, CHUNK_COLUMN]
    chunk_aggs_df = chunked_df.groupBy(*chunk_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry_in_df = chunk_aggs_df.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(
                _exclusive_window(keys, [CHUNK_COLUMN], agg)
            )
            for name, agg in aggregates.items()
        }
    )
    return chunked_df.join(carry_in_df, chunk_keys).withColumns(
        {
            name: agg.combine(
                F.col(name),
                agg.aggregate(agg.value).over(
                    _exclusive_window(chunk_keys, order, agg)
                ),
            )
            for name, agg in aggregates.items()
        }
    )


def _exclusive_window(
    keys: Sequence[str], order: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    """Build a window over the rows strictly before or strictly after the current row.

    Looking ahead reverses the sort, because an unbounded-following frame takes quadratic time.
    """
    direction = F.desc if agg.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right, F.lit(0))
