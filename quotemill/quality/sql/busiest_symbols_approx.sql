-- The symbols with at least one percent of a day's arrivals.
WITH counts AS (
    SELECT staged_at::DATE AS arrival_date, symbol, count(*) AS n
    FROM stg_price_intraday GROUP BY ALL
)
SELECT arrival_date, symbol, (sum(n) OVER (PARTITION BY arrival_date))::BIGINT AS day_rows,
       n AS row_estimate
FROM counts QUALIFY 100 * n >= day_rows
