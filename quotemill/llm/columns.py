"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    Otherwise Catalyst inlines `value` into the lambdas in `body` and re-evaluates it for every
    array element. Even a materialized binary column would be copied in full each time.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal via JSON, since `F.lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8_bytes(col_name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def steps(stop: Column, step: int = 1) -> Column:
    """Return `range(0, stop, step)` as an array column."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts are lossless, even for invalid UTF-8."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def hash_to_uniform(*values: Column) -> Column:
    """Hash `values` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
