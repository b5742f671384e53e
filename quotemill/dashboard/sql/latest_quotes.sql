-- Each symbol's 20 latest quotes of the reporting period.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE date_value BETWEEN DATE '2025-01-02' AND DATE '2025-11-28'
)
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC))::INT AS recency,
       open, high, low, close, adj_close, volume
FROM prices QUALIFY recency <= 20
