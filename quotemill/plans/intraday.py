"""Five-minute intraday job, run as a scheduled batch."""

from quotemill.loads.intraday import load_pending_bars
from quotemill.marts.candles import refresh_candles
from quotemill.storage.warehouse import Warehouse


def run_intraday(
    warehouse: Warehouse, *, strict: bool = False, screen: bool = False
) -> None:
    """Load all staged bars into the fact table and refresh the candles for the affected hours.

    Loaded bars overwrite existing ones, so retrying an interrupted run doesn't double-count volume.
    """
    load_pending_bars(warehouse, strict=strict, screen=screen)
    refresh_candles(warehouse)
