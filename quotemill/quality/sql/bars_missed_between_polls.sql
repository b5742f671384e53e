-- Per active symbol and day, the delivered bars that no poll had as its last one.
WITH delivered AS (
    SELECT DISTINCT symbol, bar.ts_utc AS ts_utc
    FROM (SELECT symbol, unnest(bars) AS bar FROM vendor_intraday)
    SEMI JOIN dim_symbol USING (symbol)
    WHERE bar.ts_utc IS NOT NULL
),
offered AS (
    SELECT DISTINCT symbol, bars[-1].ts_utc AS ts_utc, true AS was_last FROM vendor_intraday
)
SELECT symbol, ts_utc::DATE AS bar_date, count(*) AS delivered_bars,
       count(*) FILTER (was_last IS NULL) AS missed_bars,
       min(ts_utc) FILTER (was_last IS NULL) AS first_missed,
       max(ts_utc) FILTER (was_last IS NULL) AS last_missed
FROM delivered LEFT JOIN offered USING (symbol, ts_utc)
GROUP BY symbol, bar_date
