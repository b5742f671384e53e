-- Each symbol's last ten bars of the trailing 30 minutes, after all loads.
WITH stored AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
loads AS (
    SELECT symbol, ts_utc, time_bucket(INTERVAL 5 MINUTE, staged_at) AS load_no,
           max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
           sum(volume)::BIGINT AS volume
    FROM stg_price_intraday SEMI JOIN dim_symbol USING (symbol) GROUP BY ALL
),
bars AS (
    SELECT * FROM (FROM stored UNION ALL BY NAME FROM loads)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts_utc ORDER BY load_no DESC NULLS LAST) = 1
)
SELECT symbol, ts_utc, open, high, low, close, volume,
       (close::DECIMAL(19, 6) - lag(close) OVER w)::DECIMAL(19, 6) AS delta
FROM bars WHERE ts_utc >= TIMESTAMPTZ '2025-12-30 15:30:00+00'
WINDOW w AS (PARTITION BY symbol ORDER BY ts_utc) QUALIFY lead(ts_utc, 10) OVER w IS NULL
