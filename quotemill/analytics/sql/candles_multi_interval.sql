-- The stored bars as 5-, 15- and 60-minute candles.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT symbol, interval_minutes, time_bucket(to_minutes(interval_minutes), ts_utc) AS ts_start,
       first(open ORDER BY ts_utc) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts_utc) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60]) AS interval_minutes FROM bars) GROUP BY ALL
