"""Validation that quarantines invalid one-minute bars before they reach the fact table."""

import operator
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import floor_time
from quotemill.schemas import OHLC, STG_INTRADAY
from quotemill.session import run_concurrently
from quotemill.storage.warehouse import Warehouse

VALID_BARS = replace(STG_INTRADAY, name="sound_bars")
QUARANTINED_BARS = replace(
    STG_INTRADAY,
    name="quarantined_bars",
    fields={**STG_INTRADAY.fields, "reason": "string"},
)


class ScreeningResult(NamedTuple):
    """Valid bars ready to load (`sound`), and quarantined bars with their rejection `reason`."""

    sound: DataFrame
    quarantined: DataFrame


def first_violation() -> Column:
    """Return the first validation rule that a staged bar violates, or null if it is valid."""
    return (
        F.when(reduce(operator.or_, map(F.isnull, OHLC)), "missing_price")
        .when(F.least(*OHLC) <= 0, "non_positive_price")
        .when(
            F.expr("least(open, close) < low OR greatest(open, close) > high"),
            "bad_range",
        )
        .when(F.col("volume") < 0, "negative_volume")
        .when(F.col("ts_utc") != floor_time("ts_utc", 1), "off_minute")
        .when(F.col("ts_utc") > F.col("staged_at"), "from_future")
    )


def screen_bars(
    warehouse: Warehouse, staged: DataFrame, batch_name: str | None = None
) -> ScreeningResult:
    """Validate staged bars and append them to the valid and quarantine journals as `batch_name`."""
    validated = staged.withColumn("reason", first_violation())
    valid = validated.filter("reason IS NULL")
    invalid = validated.filter("reason IS NOT NULL")
    written = run_concurrently(
        warehouse.spark,
        lambda: warehouse.journal(VALID_BARS).append(valid, batch_name),
        lambda: warehouse.journal(QUARANTINED_BARS).append(invalid, batch_name),
    )
    return ScreeningResult(*written)
