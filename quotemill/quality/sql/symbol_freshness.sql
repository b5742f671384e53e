-- The trading days since each symbol's last close.
WITH last_closes AS (
    SELECT symbol_id, max(date_value) AS last_date
    FROM fact_price JOIN dim_date USING (date_sk) WHERE close IS NOT NULL GROUP BY ALL
),
ages AS (
    SELECT *, (SELECT count(*) FROM dim_date WHERE date_value > last_date) AS days_behind
    FROM last_closes
)
SELECT symbol, last_date, days_behind, CASE
    WHEN days_behind >= 20 THEN 'dormant'
    WHEN days_behind > 0 THEN 'behind'
    WHEN days_behind = 0 THEN 'current'
    ELSE 'never_priced' END AS status
FROM dim_symbol LEFT JOIN ages USING (symbol_id)
