"""Datasets for the dashboard pages, covering one symbol, a list of symbols or all symbols."""
