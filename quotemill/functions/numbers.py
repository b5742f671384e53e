"""Casts from vendor numeric values to storage types, and arithmetic on stored prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"
CASH_TYPE = "decimal(38,18)"
TRADING_DAYS_PER_YEAR = 252
ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)


def is_present(value: Column) -> Column:
    """Return whether a vendor value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def to_price(value: Column) -> Column:
    """Cast to six decimal places, rounding half away from zero. Returns null on NaN or overflow."""
    return value.try_cast(PRICE_TYPE)


def to_volume(value: Column) -> Column:
    """Truncate to a bigint. Returns null on NaN or overflow."""
    # The double 2^63 is out of range, but a direct cast would saturate it instead of failing.
    in_range = (value < 2**62) | value.try_cast("decimal(25,6)").try_cast(
        "bigint"
    ).isNotNull()
    return F.when(in_range, value.try_cast("bigint"))


def to_cash(amount: Column) -> Column:
    """Cast a double to its shortest round-trip decimal (0.24 stays 0.24), or null if it won't fit."""
    # Before version 19, Java formats some doubles above 2^53 with more digits than necessary.
    candidates = [F.format_string(f"%.{digits}g", amount) for digits in (15, 16, 17)]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == amount, text) for text in candidates]
    )
    return F.when(F.abs(amount) < 2**53, amount.try_cast(CASH_TYPE)).otherwise(
        shortest.try_cast(CASH_TYPE)
    )


def price_ratio(price: Column, base: Column) -> Column:
    """Return `price / base` for stored prices, or null if either is null or `base` is 0.

    Both are scaled to integer millionths first, so mathematically equal ratios produce identical
    doubles and tied returns compare equal.
    """
    return F.try_divide(
        F.rint(price.cast("double") * 1e6), F.rint(base.cast("double") * 1e6)
    )


def percent_change(price: Column, base: Column) -> Column:
    """Return the percent change from `base` to `price`, or null if either is null or `base` is 0."""
    return 100 * price_ratio(price - base, base)


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SQL `sum`. Returns null if both are null."""
    return F.coalesce(left + right, left, right)
