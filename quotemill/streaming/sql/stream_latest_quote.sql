-- Each symbol's newest close, with its numbers of rows and of late rows.
WITH quotes AS (
    SELECT *, ts_utc < max(ts_utc) OVER (PARTITION BY symbol ORDER BY seq) AS is_late
    FROM stg_price_intraday WHERE close IS NOT NULL
)
SELECT symbol, ts_utc, close, volume, seq, count(*) OVER w AS rows_seen,
       count(*) FILTER (is_late) OVER w AS late_rows
FROM quotes WINDOW w AS (PARTITION BY symbol)
QUALIFY row_number() OVER (w ORDER BY ts_utc DESC, seq DESC) = 1
