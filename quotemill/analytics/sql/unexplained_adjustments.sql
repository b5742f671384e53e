-- The jumps in the adjustment factor that dividends don't explain.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0 AND adj_close > 0
),
steps AS (
    SELECT *, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
           lag(adj_close::DOUBLE / close) OVER w AS prev_factor
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
with_paid AS (
    SELECT *, (SELECT coalesce(sum(dividend), 0)::DOUBLE FROM fact_dividend d
               WHERE d.symbol_id = s.symbol_id
                 AND ex_date > prev_date AND ex_date <= trade_date) AS paid
    FROM steps s
)
SELECT symbol, trade_date, prev_date, close, paid,
       adj_close::DOUBLE / close / prev_factor * (1 - paid / prev_close) AS implied_ratio
FROM with_paid WHERE implied_ratio < 0.99 OR implied_ratio > 1.01
