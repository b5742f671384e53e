"""Display labels for summary metrics. Null inputs produce null labels unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_label(price: Column) -> Column:
    """Format a price with exactly two decimals, rounding half away from zero, e.g. 1234.50."""
    return F.round(price, 2).cast("decimal(38,2)").cast("string")


def change_label(change: Column) -> Column:
    """Format a change with an explicit sign and two decimals, e.g. +1.25."""
    return F.concat(F.when(change < 0, "-").otherwise("+"), price_label(F.abs(change)))


def percent_label(percent: Column) -> Column:
    """Format a signed percentage, e.g. -0.40%. Nulls are shown as a dash."""
    return F.coalesce(F.concat(change_label(percent), F.lit("%")), F.lit("–"))


def volume_label(volume: Column) -> Column:
    """Format a volume with spaces as thousands separators, e.g. 1 234 567."""
    return F.translate(F.format_number(volume, 0), ",", " ")


def date_label(date_col: Column) -> Column:
    """Format a date as an ISO 8601 string, e.g. 2025-11-28."""
    return date_col.cast("string")


def dividend_label(dividend: Column) -> Column:
    """Format a dividend's chart marker label without trailing zeros, e.g. "Dividend: 0.24"."""
    amount = F.call_function("format_number", dividend, F.lit("0." + "#" * 18))
    return F.concat(F.lit("Dividend: "), amount)
