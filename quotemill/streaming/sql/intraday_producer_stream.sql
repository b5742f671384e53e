-- The polls' last bars, without those whose time was the last one sent.
WITH offers AS (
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
)
SELECT poll_id, symbol AS msg_key, symbol, ts_utc, open, high, low, close, volume FROM sent
