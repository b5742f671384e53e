"""Dates and clock intervals of instants, independent of the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def in_utc(clock: datetime | None = None) -> datetime:
    """`clock` as a UTC time. A time without a zone is taken as UTC, and none at all as now."""
    if clock is None:
        return datetime.now(UTC)
    return clock.astimezone(UTC) if clock.tzinfo else clock.replace(tzinfo=UTC)


def date_of(time: Column | str, zone: str = "UTC") -> Column:
    """The calendar date of an instant in `zone`."""
    local = time if zone == "UTC" else F.from_utc_timestamp(time, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local) / SECONDS_PER_DAY).cast("int")
    )


def floor_time(time: Column | str, minutes: int) -> Column:
    """The start of the UTC clock interval, `minutes` long, that holds an instant."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60 * minutes)))


def shift_time(time: Column | str, minutes: Column | int) -> Column:
    """The instant `minutes` later, or earlier if they are negative."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(minutes).cast("bigint") * 60_000_000
    )


def date_key(day: Column | str) -> Column:
    """A date written as the number yyyymmdd."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def in_date_range(day: str, first: date | None, last: date | None) -> Column:
    """Whether a date lies between two bounds, each inclusive and optional."""
    inside = F.lit(True)
    if first is not None:
        inside &= F.col(day) >= first
    if last is not None:
        inside &= F.col(day) <= last
    return inside
