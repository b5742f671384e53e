-- The stretches in which a symbol's rows arrived at most ten minutes apart.
WITH gaps AS (
    SELECT *, staged_at - lag(staged_at) OVER (PARTITION BY symbol ORDER BY staged_at) AS gap
    FROM stg_price_intraday
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY symbol ORDER BY staged_at) AS session_no
    FROM gaps
)
SELECT symbol, min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at,
       count(*) AS row_count, max(ts_utc) AS newest_ts_utc
FROM numbered GROUP BY symbol, session_no
