-- The bar-to-bar changes of the trailing window, with each symbol's last ten marked.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT symbol, ts_utc, open, high, low, close, volume,
       (close::DECIMAL(19, 6) - lag(close) OVER w)::DECIMAL(19, 6) AS delta,
       lead(ts_utc, 10) OVER w IS NULL AS in_tail
FROM bars WHERE ts_utc >= TIMESTAMPTZ '2025-12-26 18:30:00+00'
WINDOW w AS (PARTITION BY symbol ORDER BY ts_utc)
