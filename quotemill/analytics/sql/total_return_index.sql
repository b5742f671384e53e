-- The index with dividends reinvested, beside the price index.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
steps AS (
    SELECT *, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
with_paid AS (
    SELECT *, (SELECT coalesce(sum(dividend), 0)::DOUBLE FROM fact_dividend d
               WHERE d.symbol_id = s.symbol_id AND dividend > 0
                 AND ex_date > prev_date AND ex_date <= trade_date) AS paid
    FROM steps s
)
SELECT symbol, trade_date, close, paid,
       100 * product(coalesce((close + paid) / prev_close, 1)) OVER w AS total_return_index,
       100 * close::DOUBLE / first(close) OVER w AS price_index
FROM with_paid WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
