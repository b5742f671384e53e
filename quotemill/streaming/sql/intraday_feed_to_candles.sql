-- The candles once the published bars have gone through their five-minute loads.
WITH stored AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
offers AS (
    SELECT poll_id, polled_at, symbol, bar.ts_utc AS ts_utc,
           TRY_CAST(bar.open::VARCHAR AS DECIMAL(18, 6)) AS open,
           TRY_CAST(bar.high::VARCHAR AS DECIMAL(18, 6)) AS high,
           TRY_CAST(bar.low::VARCHAR AS DECIMAL(18, 6)) AS low,
           TRY_CAST(bar.close::VARCHAR AS DECIMAL(18, 6)) AS close,
           coalesce(TRY_CAST(trunc(bar.volume) AS BIGINT), 0) AS volume
    FROM (SELECT *, bars[-1] AS bar FROM vendor_intraday)
    SEMI JOIN dim_symbol USING (symbol)
    WHERE bar.ts_utc IS NOT NULL
),
sent AS (
    SELECT * FROM offers
    QUALIFY ts_utc IS DISTINCT FROM lag(ts_utc) OVER (PARTITION BY symbol ORDER BY poll_id)
),
loads AS (
    SELECT symbol, ts_utc, time_bucket(INTERVAL 5 MINUTE, polled_at) AS load_no,
           max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
           sum(volume)::BIGINT AS volume
    FROM sent SEMI JOIN dim_symbol USING (symbol) GROUP BY ALL
),
bars AS (
    SELECT * FROM (FROM stored UNION ALL BY NAME FROM loads)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts_utc ORDER BY load_no DESC NULLS LAST) = 1
),
candles AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m,
           first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
           last(close ORDER BY ts_utc) AS close_5m, sum(volume)::BIGINT AS volume_5m
    FROM bars GROUP BY ALL
)
SELECT candles.* FROM candles JOIN dim_date ON date_value = ts_5m::DATE
