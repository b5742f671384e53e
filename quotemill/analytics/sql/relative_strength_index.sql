-- The recursively smoothed 14-day relative strength index, step by step.
WITH RECURSIVE prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
moves AS (
    SELECT symbol, trade_date, row_number() OVER w AS n,
           greatest(close - lag(close) OVER w, 0)::DOUBLE AS gain,
           greatest(lag(close) OVER w - close, 0)::DOUBLE AS loss
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
steps AS (
    SELECT symbol, max(trade_date) AS trade_date, max(n) AS n,
           sum(gain) / 14 AS avg_gain, sum(loss) / 14 AS avg_loss
    FROM moves WHERE n <= 15 GROUP BY symbol HAVING count(*) = 15
    UNION ALL
    SELECT m.symbol, m.trade_date, m.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM steps s JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1
)
SELECT symbol, trade_date, avg_gain, avg_loss,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14
FROM steps
