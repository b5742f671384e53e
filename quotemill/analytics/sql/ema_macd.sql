-- Exponential averages of the close and their convergence signal, step by step.
WITH RECURSIVE prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
numbered AS (
    SELECT symbol, trade_date, close, row_number() OVER w AS n
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
steps AS (
    SELECT *, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26, 0::DOUBLE AS macd_signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.*, s.ema_12 + (p.close - s.ema_12) * 2 / 13 AS fast,
           s.ema_26 + (p.close - s.ema_26) * 2 / 27 AS slow,
           s.macd_signal + (fast - slow - s.macd_signal) * 2 / 10
    FROM steps s JOIN numbered p ON p.symbol = s.symbol AND p.n = s.n + 1
)
SELECT symbol, trade_date, close, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM steps
