-- Each symbol's volume by half hour of the day.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
half_hours AS (
    SELECT symbol, (60 * hour(ts_utc) + minute(ts_utc) // 30 * 30)::INT AS start_minute,
           count(DISTINCT ts_utc::DATE) AS day_count, sum(volume)::BIGINT AS volume
    FROM bars WHERE volume > 0 GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol) AS volume_share FROM half_hours
