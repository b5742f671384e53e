-- All symbols in order, marking those with prices and the first three of these.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
)
SELECT symbol, row_number() OVER (ORDER BY symbol) AS list_position, has_prices,
       has_prices AND row_number() OVER (PARTITION BY has_prices ORDER BY symbol) <= 3 AS is_default
FROM (SELECT symbol, symbol IN (SELECT symbol FROM prices) AS has_prices FROM dim_symbol)
