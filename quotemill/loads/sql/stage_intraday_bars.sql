-- Every polled bar of an active symbol that has a time and any value.
WITH polled AS (
    SELECT poll_id, polled_at, symbol, bar.ts_utc AS ts_utc,
           TRY_CAST(bar.open::VARCHAR AS DECIMAL(18, 6)) AS open,
           TRY_CAST(bar.high::VARCHAR AS DECIMAL(18, 6)) AS high,
           TRY_CAST(bar.low::VARCHAR AS DECIMAL(18, 6)) AS low,
           TRY_CAST(bar.close::VARCHAR AS DECIMAL(18, 6)) AS close,
           coalesce(TRY_CAST(trunc(bar.volume) AS BIGINT), 0) AS volume
    FROM (SELECT *, unnest(bars) AS bar FROM vendor_intraday)
    SEMI JOIN dim_symbol USING (symbol)
    WHERE bar.ts_utc IS NOT NULL
      AND (NOT isnan(bar.open) OR NOT isnan(bar.high) OR NOT isnan(bar.low)
           OR NOT isnan(bar.close) OR NOT isnan(bar.volume))
)
SELECT poll_id, symbol, ts_utc, open, high, low, close, volume FROM polled
