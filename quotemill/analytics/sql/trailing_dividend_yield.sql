-- Each price with the dividends of the 365 days that end on it.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
)
SELECT symbol, trade_date, close, count(dividend) AS payment_count,
       coalesce(sum(dividend), 0)::DOUBLE AS paid_365d,
       CASE WHEN close > 0 THEN paid_365d / close END AS dividend_yield
FROM prices p LEFT JOIN fact_dividend d
  ON d.symbol_id = p.symbol_id AND ex_date BETWEEN trade_date - 364 AND trade_date
GROUP BY symbol, trade_date, close
