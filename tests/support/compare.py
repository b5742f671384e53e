"""Helpers for comparing query results with each other and with reference SQL."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

import quotemill
from quotemill.queries import PACKAGES

ROOT = Path(quotemill.__file__).parent
SQL_FILES = {
    file.stem: file for name in PACKAGES for file in ROOT.glob(f"{name}/sql/*.sql")
}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, registering each Parquet table in `data_dir` as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference SQL file from the library and return its result."""
    return run_sql(SQL_FILES[name].read_text(encoding="utf-8"), data_dir)


def compute_log_returns(data_dir: str | Path) -> dict[str, pd.Series]:
    """Compute each symbol's log returns between consecutive positive closes, indexed by date."""
    statement = """
        SELECT symbol, date_value,
               ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date_value)) AS value
        FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
        WHERE close > 0 QUALIFY value IS NOT NULL ORDER BY ALL"""
    returns = run_sql(statement, data_dir).to_pandas().set_index("date_value")
    return {symbol: rows.value for symbol, rows in returns.groupby("symbol")}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are returned in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, abs_tol: float = 1e-12
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]
