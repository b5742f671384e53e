"""User-selected symbol and date filters."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import in_date_range
from quotemill.functions.symbols import Symbols, matches_symbols
from quotemill.marts import views
from quotemill.schemas import DIM_DATE, FACT_DIVIDEND, FACT_PRICE
from quotemill.storage.spec import TableSpec
from quotemill.storage.warehouse import Warehouse


class Selection(NamedTuple):
    """A filter on symbols (all by default) and a date range with optional, inclusive bounds."""

    symbols: Symbols = None
    date_from: date | None = None
    date_to: date | None = None

    def prices(self, warehouse: Warehouse) -> DataFrame:
        """Return the selected daily prices."""
        df = views.prices(warehouse, self._periods(warehouse, FACT_PRICE))
        return df.filter(self._condition("trade_date"))

    def dividends(self, warehouse: Warehouse) -> DataFrame:
        """Return the selected dividends."""
        df = views.dividend_daily(warehouse, self._periods(warehouse, FACT_DIVIDEND))
        return df.filter(self._condition("ex_date"))

    def _periods(self, warehouse: Warehouse, fact_spec: TableSpec) -> DataFrame:
        """Read the fact table within key bounds from the date dimension, enabling data skipping."""
        dates = warehouse.read(DIM_DATE).filter(
            in_date_range("date_value", self.date_from, self.date_to)
        )
        min_date_sk, max_date_sk = dates.agg(F.min("date_sk"), F.max("date_sk")).first()
        table = warehouse.table(fact_spec)
        return (
            table.read([])
            if min_date_sk is None
            else table.read_between(min_date_sk, max_date_sk)
        )

    def _condition(self, date_col: str) -> Column:
        return matches_symbols(self.symbols) & in_date_range(
            date_col, self.date_from, self.date_to
        )
