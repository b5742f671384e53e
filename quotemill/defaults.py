"""Default reporting period and as-of timestamps for the predefined queries.

These are fixed so that query results are reproducible. Jobs default to the wall clock.
"""

from datetime import UTC, date, datetime

from quotemill.sources.vendor import Request

NIGHTLY_REQUEST = Request(start=date(2024, 1, 1), end=date(2025, 12, 31))
LOAD_CLOCK = datetime(2026, 1, 1, tzinfo=UTC)

TODAY = date(2025, 12, 30)
REPORT_FROM = date(2025, 1, 2)
REPORT_TO = date(2025, 11, 28)
SESSION_DATE = date(2025, 12, 23)

TICKS_CLOCK = datetime(2025, 12, 26, 18, tzinfo=UTC)
LIVE_CLOCK = datetime(2025, 12, 26, 19, tzinfo=UTC)
FEED_CLOCK = datetime(2025, 12, 30, 16, tzinfo=UTC)
FIRST_REFRESH = datetime(2025, 12, 26, 19, 5, tzinfo=UTC)
END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)

TRAINING_CUTOFF = date(2025, 6, 30)
