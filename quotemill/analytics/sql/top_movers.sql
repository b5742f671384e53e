-- Each day's ten biggest gainers and losers.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
moves AS (
    SELECT *, lag(close) OVER w AS prev_close,
           (1000000::DECIMAL(20) * close)::BIGINT / (1000000::DECIMAL(20) * prev_close)::BIGINT
               AS growth
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT trade_date, side,
       (row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(growth - 1) DESC, symbol_id
       ))::INT AS place,
       symbol, close, growth - 1 AS daily_return
FROM (SELECT *, CASE WHEN growth > 1 THEN 'gainer' ELSE 'loser' END AS side FROM moves)
WHERE growth <> 1 QUALIFY place <= 10
