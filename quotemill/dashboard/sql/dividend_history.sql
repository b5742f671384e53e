-- The dividends of the reporting period, with the labels of their markers.
SELECT symbol, date_value AS ex_date, dividend,
       'Dividend: ' || rtrim(rtrim(dividend::VARCHAR, '0'), '.') AS marker_label
FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
WHERE date_value BETWEEN DATE '2025-01-02' AND DATE '2025-11-28'
