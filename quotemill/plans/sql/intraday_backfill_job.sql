-- The candles that hold a polled bar, once the last listing of each has replaced the stored one.
WITH winners AS (
    SELECT symbol, bar.ts_utc AS ts_utc, true AS is_polled,
           TRY_CAST(bar.open::VARCHAR AS DECIMAL(18, 6)) AS open,
           TRY_CAST(bar.high::VARCHAR AS DECIMAL(18, 6)) AS high,
           TRY_CAST(bar.low::VARCHAR AS DECIMAL(18, 6)) AS low,
           TRY_CAST(bar.close::VARCHAR AS DECIMAL(18, 6)) AS close,
           coalesce(TRY_CAST(trunc(bar.volume) AS BIGINT), 0) AS volume
    FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place FROM vendor_intraday)
    SEMI JOIN dim_symbol USING (symbol)
    WHERE bar.ts_utc IS NOT NULL
      AND (NOT isnan(bar.open) OR NOT isnan(bar.high) OR NOT isnan(bar.low)
           OR NOT isnan(bar.close) OR NOT isnan(bar.volume))
    QUALIFY row_number() OVER (PARTITION BY symbol, bar.ts_utc ORDER BY poll_id DESC, place DESC) = 1
),
bars AS (
    FROM winners
    UNION ALL BY NAME
    FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id) ANTI JOIN winners USING (symbol, ts_utc)
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m,
       first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
       last(close ORDER BY ts_utc) AS close_5m, sum(volume)::BIGINT AS volume_5m, count(*) AS bar_count
FROM bars SEMI JOIN dim_date ON date_value = ts_utc::DATE
GROUP BY ALL HAVING bool_or(is_polled)
