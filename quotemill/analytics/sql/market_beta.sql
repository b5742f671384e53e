-- The regression of each symbol's log returns on the market's.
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
returns AS (
    SELECT symbol, ln(growth) AS own, avg(ln(growth)) OVER (PARTITION BY trade_date) AS market
    FROM moves WHERE growth IS NOT NULL
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
           AS correlation
FROM returns GROUP BY symbol HAVING count(*) >= 60
