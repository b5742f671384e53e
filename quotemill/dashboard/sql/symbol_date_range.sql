-- Each symbol's date bounds and default look-back, and the overall bounds.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
)
SELECT symbol, min(trade_date) AS min_date, max(trade_date) AS max_date,
       greatest(min_date, coalesce(max_date, DATE '2025-12-30') - 180) AS date_from,
       coalesce(max_date, DATE '2025-12-30') AS date_to,
       (SELECT min(trade_date) FROM prices) AS overall_min_date,
       (SELECT max(trade_date) FROM prices) AS overall_max_date
FROM dim_symbol LEFT JOIN prices USING (symbol) GROUP BY symbol
