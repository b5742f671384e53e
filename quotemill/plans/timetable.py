"""Weekday schedules for the intraday and nightly jobs, in the operating office's time zone."""

from datetime import time
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.clock import SECONDS_PER_DAY

FRIDAY = 4


class Schedule(NamedTuple):
    """A Monday-to-Friday schedule at intervals of `minutes`, from `first` through `last` in `zone`."""

    job: str
    first: time
    last: time
    minutes: int = 5
    zone: str = "Europe/Warsaw"

    def next_run(self, timestamp: Column | str) -> Column:
        """Return the first scheduled run time strictly after `timestamp`."""
        local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, self.zone))
        first_slot, last_slot = (
            3600 * t.hour + 60 * t.minute for t in (self.first, self.last)
        )
        second_of_day = F.pmod(local_seconds, F.lit(SECONDS_PER_DAY))
        interval = 60 * self.minutes
        next_slot = F.greatest(
            F.lit(first_slot),
            second_of_day
            + interval
            - F.pmod(second_of_day - first_slot, F.lit(interval)),
        )
        weekday = F.weekday(
            F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))
        )
        days_ahead = F.when(weekday < FRIDAY, 1).otherwise(7 - weekday)
        is_today = (weekday <= FRIDAY) & (next_slot <= last_slot)
        offset = F.when(is_today, next_slot).otherwise(
            days_ahead * SECONDS_PER_DAY + first_slot
        )
        return F.to_utc_timestamp(
            F.timestamp_seconds(local_seconds - second_of_day + offset), self.zone
        )


INTRADAY = Schedule("intraday", time(15), time(22, 55))
NIGHTLY = Schedule("nightly", time(23, 30), time(23, 30))
