"""Helpers for filtering and comparing ticker symbols, which are matched as exact strings."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

Symbols = str | Collection[str] | None


def to_symbol_list(symbols: Symbols) -> list[str]:
    """Convert a single symbol or a collection of symbols to a list. None gives an empty list."""
    return [symbols] if isinstance(symbols, str) else list(symbols or [])


def matches_symbols(symbols: Symbols) -> Column:
    """Return a predicate for rows whose `symbol` is in `symbols`. None matches all rows."""
    return (
        F.lit(True)
        if symbols is None
        else F.col("symbol").isin(to_symbol_list(symbols))
    )


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters, for detecting misspelled symbols."""
    return F.translate(F.trim(symbol), string.ascii_lowercase, string.ascii_uppercase)
