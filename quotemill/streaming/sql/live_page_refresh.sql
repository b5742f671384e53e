-- The page worked out in full at each refresh at which a bar arrives or ages out, where it differs.
WITH versions AS (
    SELECT symbol, bars[-1].ts_utc AS ts_utc, TRY_CAST(bars[-1].close::VARCHAR AS DECIMAL(18, 6)) AS close,
           poll_id, polled_at
    FROM vendor_intraday SEMI JOIN dim_symbol USING (symbol) WHERE bars[-1].ts_utc IS NOT NULL
    UNION ALL
    SELECT symbol, ts_utc, close, NULL, TIMESTAMPTZ '2025-12-26 19:05:00'
    FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id)
),
refreshes AS (
    SELECT DISTINCT symbol, greatest(time_bucket(INTERVAL 5 SECOND, moment) + INTERVAL 5 SECOND,
                                     TIMESTAMPTZ '2025-12-26 19:05:00') AS refreshed_at
    FROM (SELECT symbol, unnest([polled_at - INTERVAL 1 MICROSECOND, ts_utc + INTERVAL 30 MINUTE]) AS moment
          FROM versions)
),
windows AS (
    SELECT symbol, refreshed_at, ts_utc, close
    FROM (SELECT *, refreshed_at - INTERVAL 30 MINUTE AS opens FROM refreshes) JOIN versions USING (symbol)
    WHERE polled_at <= refreshed_at AND ts_utc >= opens
    QUALIFY row_number() OVER (PARTITION BY symbol, refreshed_at, ts_utc ORDER BY poll_id DESC NULLS LAST) = 1
),
pages AS (
    SELECT symbol, refreshed_at, count(ts_utc) AS bar_count, max(ts_utc) AS ts_utc,
           list(close ORDER BY ts_utc DESC) AS closes
    FROM refreshes LEFT JOIN windows USING (symbol, refreshed_at) GROUP BY ALL
),
shown AS (
    SELECT * EXCLUDE closes, closes[1] AS close, (closes[1]::DECIMAL(19, 6) - closes[2])::DECIMAL(19, 6) AS delta
    FROM pages
)
FROM shown
WINDOW before AS (PARTITION BY symbol ORDER BY refreshed_at)
QUALIFY bar_count != lag(bar_count, 1, 0) OVER before OR ts_utc IS DISTINCT FROM lag(ts_utc) OVER before
     OR close IS DISTINCT FROM lag(close) OVER before OR delta IS DISTINCT FROM lag(delta) OVER before
