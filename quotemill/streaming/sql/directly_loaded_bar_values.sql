-- The intraday fact once each poll's last bar is loaded, without its ids.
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
loads AS (
    SELECT *, poll_id AS load_no FROM offers
)
SELECT symbol_id, ts_utc, open, high, low, close, volume
FROM (FROM fact_price_intraday_raw UNION ALL BY NAME FROM loads JOIN dim_symbol USING (symbol))
QUALIFY row_number() OVER (PARTITION BY symbol_id, ts_utc ORDER BY load_no DESC NULLS LAST) = 1
