-- Each day's advancers and decliners, and an equal-weighted index.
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
),
days AS (
    SELECT trade_date, count(*) FILTER (close > prev_close) AS advancers,
           count(*) FILTER (close < prev_close) AS decliners,
           count(*) FILTER (close = prev_close) AS unchanged, avg(growth - 1) AS mean_return
    FROM moves WHERE growth IS NOT NULL GROUP BY trade_date
)
SELECT *, 100 * exp(sum(ln(1 + mean_return)) OVER w) AS index_level,
       (sum(advancers - decliners) OVER w)::BIGINT AS advance_decline_line
FROM days WINDOW w AS (ORDER BY trade_date)
