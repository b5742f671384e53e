-- Each symbol's 50 latest bars of the trailing window.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT symbol, ts_utc,
       (row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC))::INT AS recency,
       open, high, low, close, volume
FROM bars WHERE ts_utc >= TIMESTAMPTZ '2025-12-26 17:30:00+00' QUALIFY recency <= 50
