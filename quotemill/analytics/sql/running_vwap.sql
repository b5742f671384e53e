-- The volume-weighted average price through each day.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT symbol, ts_utc, close, (sum(volume) OVER w)::BIGINT AS cum_volume,
       sum((high::DOUBLE + low + close) / 3 * volume) OVER w / cum_volume AS vwap
FROM bars WHERE high > 0 AND low > 0 AND close > 0 AND volume > 0
WINDOW w AS (PARTITION BY symbol, ts_utc::DATE ORDER BY ts_utc)
