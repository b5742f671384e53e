-- Candles of the last rows that arrived within ten minutes of the candle's close.
WITH bars AS (
    SELECT * FROM stg_price_intraday
    WHERE staged_at < time_bucket(INTERVAL 5 MINUTE, ts_utc) + INTERVAL 15 MINUTE
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts_utc)
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m,
       first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
       last(close ORDER BY ts_utc) AS close_5m, sum(volume)::BIGINT AS volume_5m,
       count(*) AS bar_count
FROM bars GROUP BY ALL
