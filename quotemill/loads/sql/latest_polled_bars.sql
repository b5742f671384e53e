-- Each active symbol's newest polled bar.
WITH polled AS (
    SELECT poll_id, polled_at, symbol, bar.ts_utc AS ts_utc, place,
           TRY_CAST(bar.open::VARCHAR AS DECIMAL(18, 6)) AS open,
           TRY_CAST(bar.high::VARCHAR AS DECIMAL(18, 6)) AS high,
           TRY_CAST(bar.low::VARCHAR AS DECIMAL(18, 6)) AS low,
           TRY_CAST(bar.close::VARCHAR AS DECIMAL(18, 6)) AS close,
           coalesce(TRY_CAST(trunc(bar.volume) AS BIGINT), 0) AS volume
    FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place FROM vendor_intraday)
    SEMI JOIN dim_symbol USING (symbol)
    WHERE bar.ts_utc IS NOT NULL
)
SELECT symbol, poll_id, ts_utc, open, high, low, close, volume FROM polled
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC, poll_id DESC, place DESC) = 1
