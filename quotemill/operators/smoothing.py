"""Exponential moving averages (EMAs), a recurrence that Spark's window functions can't express.

Rows are partitioned by symbol and sorted within partitions. Each task then processes one Arrow
batch at a time, keeping only the last EMA values as state between batches.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Average(NamedTuple):
    """An EMA of the column `source` with smoothing factor `weight`, seeded by a symbol's first value.

    The source must contain non-null doubles, and may be a previously defined average.
    """

    source: str
    weight: float

    @classmethod
    def spanning(cls, source: str, span: int) -> "Average":
        """Create an EMA with a span of `span` periods."""
        return cls(source, 2 / (span + 1))


def with_exponential_averages(rows: DataFrame, **averages: Average) -> DataFrame:
    """Add a column for each EMA, computed per `symbol_id` in `trade_date` order."""
    ema_fields = [StructField(name, DoubleType()) for name in averages]
    return (
        rows.repartition("symbol_id")
        .sortWithinPartitions("symbol_id", "trade_date")
        .mapInArrow(
            lambda batches: _smooth(batches, averages),
            StructType([*rows.schema, *ema_fields]),
        )
    )


def _smooth(
    batches: Iterator[pa.RecordBatch], averages: Mapping[str, Average]
) -> Iterator[pa.RecordBatch]:
    """Append EMA columns, seeding each batch with the last EMA so a symbol can span batches."""
    last_emas: dict[str, pd.Series] = {}
    for batch in batches:
        symbol_ids = batch["symbol_id"].to_numpy()
        for name, (source, weight) in averages.items():
            values = pd.concat(
                [last_emas.get(name), pd.Series(batch[source].to_numpy(), symbol_ids)]
            )
            ema = (
                values.groupby(level=0)
                .ewm(alpha=weight, adjust=False)
                .mean()
                .to_numpy()
            )
            last_emas[name] = pd.Series(ema[-1:], values.index[-1:])
            batch = batch.append_column(name, pa.array(ema[len(ema) - len(batch) :]))
        yield batch
