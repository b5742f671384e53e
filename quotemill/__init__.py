"""A market-data warehouse on Spark: ingestion, marts, streaming and price and bar analytics."""

from quotemill.session import build_session
from quotemill.storage.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
