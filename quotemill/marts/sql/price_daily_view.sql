-- Daily prices with their symbol, name and date.
SELECT symbol_id, symbol, name, date_sk, date_value, open, high, low, close, adj_close, volume
FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
