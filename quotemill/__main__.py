"""CLI entry point for `python -m quotemill` and `spark-submit`."""

from quotemill.cli import main

raise SystemExit(main())
