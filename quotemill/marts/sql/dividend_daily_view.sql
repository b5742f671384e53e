-- Dividends with their symbol, name and ex-date.
SELECT symbol_id, symbol, name, date_sk, date_value AS ex_date, dividend
FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
