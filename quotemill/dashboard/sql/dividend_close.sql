-- The dividends of the reporting period, each with that day's close.
SELECT symbol, date_value AS ex_date, dividend, close
FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
LEFT JOIN fact_price USING (symbol_id, date_sk)
WHERE date_value BETWEEN DATE '2025-01-02' AND DATE '2025-11-28'
