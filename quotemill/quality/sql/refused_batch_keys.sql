-- The symbols and dates that a staged batch holds more than once, of those that a night would load.
WITH staged AS (
    SELECT 'fact_price' AS target, batch_id, symbol, date_value,
           (open, high, low, close, adj_close, volume)::VARCHAR AS content
    FROM stg_price
    UNION ALL
    SELECT 'fact_dividend', batch_id, symbol, ex_date, dividend::VARCHAR
    FROM stg_dividend
    WHERE symbol IN (SELECT symbol FROM dim_symbol UNION SELECT symbol FROM stg_price)
      AND ex_date IN (SELECT date_value FROM dim_date UNION SELECT date_value FROM stg_price)
)
SELECT target, batch_id, symbol, date_value, count(*) AS copies,
       count(DISTINCT content) = 1 AS are_identical
FROM staged GROUP BY target, batch_id, symbol, date_value HAVING count(*) > 1
