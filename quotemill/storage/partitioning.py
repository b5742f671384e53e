"""Time-based partitioning schemes for tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.clock import SECONDS_PER_DAY, date_of, in_utc

SECONDS_PER_HOUR = 3600
EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Partitioning:
    """A partition `column` whose `value` is derived from the stored column `source`.

    The partition with `number` n covers `[n * width, (n + 1) * width)` in the source column's
    units, and the SQL function `from_units` converts such a bound to the source's type. If a `time`
    column is set, writes to a partition are distributed across tasks by hour.
    """

    column: str
    value: Callable[[], Column]
    source: str
    from_units: str
    width: int
    number: Callable[[str], int] = int
    time: str | None = None

    def holds(self, partitions: Collection[str]) -> Column:
        """Build a filter for the partitions, using ranges to allow Parquet predicate pushdown."""
        numbers = set(map(self.number, partitions))
        starts = sorted(number for number in numbers if number - 1 not in numbers)
        ends = sorted(number + 1 for number in numbers if number + 1 not in numbers)
        ranges = [
            f"{self._reaches(start * self.width)} AND NOT {self._reaches(end * self.width)}"
            for start, end in zip(starts, ends, strict=True)
        ]
        return F.expr(_build_balanced_or(ranges))

    def since(self, start: date | datetime) -> Column:
        """Build a filter for the partition containing `start` and all later ones."""
        return F.expr(self._reaches(self.number_at(start) * self.width))

    def number_at(self, instant: date | datetime) -> int:
        """Return the number of the partition containing `instant`. A date means midnight UTC."""
        if not isinstance(instant, datetime):
            instant = datetime.combine(instant, datetime.min.time())
        unit_seconds = {"timestamp_seconds": 1, "date_from_unix_date": SECONDS_PER_DAY}[
            self.from_units
        ]
        return int(in_utc(instant).timestamp() // (unit_seconds * self.width))

    def _reaches(self, lower_bound: int) -> str:
        return f"`{self.source}` >= {self.from_units}({lower_bound})"


def by_date(column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(
        column, lambda: F.col(column), column, "date_from_unix_date", 1, _day_no
    )


def by_days(column: str, days: int) -> Partitioning:
    """Partition by a date column in periods of `days` days, numbered from the Unix epoch."""
    partition_sql = f"floor(unix_date(`{column}`) / {days})"
    return Partitioning(
        "period_no", lambda: F.expr(partition_sql), column, "date_from_unix_date", days
    )


def by_utc_day(ts_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(
        "utc_day",
        lambda: date_of(ts_col),
        ts_col,
        "timestamp_seconds",
        SECONDS_PER_DAY,
        _day_no,
        ts_col,
    )


def by_utc_hour(ts_col: str) -> Partitioning:
    """Partition by the hour of a timestamp column, numbered from the Unix epoch."""

    def get_epoch_hour() -> Column:
        return F.floor(F.unix_seconds(ts_col) / SECONDS_PER_HOUR)

    return Partitioning(
        "hour_no", get_epoch_hour, ts_col, "timestamp_seconds", SECONDS_PER_HOUR
    )


def by_date_key(column: str, width: int) -> Partitioning:
    """Partition by `date_sk` in ranges of `width` values."""
    partition_sql = f"floor(date_sk / {width})"
    return Partitioning(
        column, lambda: F.expr(partition_sql), "date_sk", "bigint", width
    )


BY_MONTH_KEY = by_date_key("month_sk", 100)
BY_YEAR_KEY = by_date_key("year_sk", 10_000)


def expand_hour_partitions(
    hours: Collection[str], before: int, after: int
) -> list[str]:
    """Expand each hourly partition to include `before` earlier and `after` later hours."""
    return sorted(
        {
            str(int(hour) + offset)
            for hour in hours
            for offset in range(-before, after + 1)
        }
    )


def _day_no(partition: str) -> int:
    return (date.fromisoformat(partition) - EPOCH).days


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree, since a chain of thousands would overflow the optimizer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])}) OR ({_build_balanced_or(conditions[mid:])})"
