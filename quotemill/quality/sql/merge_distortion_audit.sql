-- Per symbol, merged bars against their last arrivals.
WITH arrivals AS (
    SELECT *, seq = max(seq) OVER bar AS is_last, count(*) OVER bar AS copies,
           max(close) OVER bar AS merged_close
    FROM stg_price_intraday WINDOW bar AS (PARTITION BY symbol, ts_utc)
)
SELECT symbol, count(*) FILTER (is_last) AS bar_count,
       count(*) FILTER (is_last AND copies > 1) AS repeated_bars,
       count(*) FILTER (is_last AND close IS DISTINCT FROM merged_close) AS wrong_close_bars,
       coalesce(sum(volume), 0)::BIGINT AS merged_volume,
       coalesce(sum(volume) FILTER (is_last), 0)::BIGINT AS last_volume,
       merged_volume - last_volume AS excess_volume
FROM arrivals GROUP BY symbol
