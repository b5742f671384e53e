-- Range and volume over 30-minute windows that start every five minutes.
WITH bars AS (
    SELECT * FROM stg_price_intraday QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts_utc)
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) - to_minutes(back) AS window_start,
       count(*) AS bar_count, max(high) AS high, min(low) AS low, sum(volume)::BIGINT AS volume
FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25]) AS back FROM bars) GROUP BY ALL
