-- The bars from 30 minutes before the clock on.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT symbol, ts_utc, open, high, low, close, volume
FROM bars WHERE ts_utc >= TIMESTAMPTZ '2025-12-26 18:30:00+00'
