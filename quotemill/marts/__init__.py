"""Data marts: three views over the star schema, plus materialized returns and candles."""
