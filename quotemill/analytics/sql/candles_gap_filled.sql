-- Each symbol's day on an unbroken five-minute grid.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
occupied AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m, count(*) AS bar_count,
           sum(volume)::BIGINT AS volume, arg_max(close, ts_utc) AS close
    FROM bars GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(ts_5m), max(ts_5m), INTERVAL 5 MINUTE)) AS ts_5m
    FROM occupied o GROUP BY symbol, o.ts_5m::DATE
)
SELECT symbol, ts_5m, coalesce(bar_count, 0) AS bar_count, coalesce(volume, 0) AS volume_5m,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, ts_5m::DATE ORDER BY ts_5m)
           AS last_close
FROM grid LEFT JOIN occupied USING (symbol, ts_5m)
