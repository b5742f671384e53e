-- Each month's five groups by the previous six months' return.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
months AS (
    SELECT symbol_id, date_trunc('month', trade_date)::DATE AS month_start,
           (1000000::DECIMAL(20) * last(close ORDER BY trade_date))::BIGINT AS close
    FROM prices GROUP BY ALL
),
entrants AS (
    SELECT m.symbol_id, m.month_start, a.close / b.close - 1 AS momentum,
           m.close / a.close - 1 AS outcome
    FROM months m
    JOIN months a ON a.symbol_id = m.symbol_id AND a.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months b ON b.symbol_id = m.symbol_id AND b.month_start = m.month_start - INTERVAL 7 MONTH
),
ranked AS (
    SELECT *, (1 + 5 * (row_number() OVER (w ORDER BY momentum, symbol_id) - 1)
                   // count(*) OVER w)::INT AS quintile
    FROM entrants WINDOW w AS (PARTITION BY month_start)
)
SELECT month_start, quintile, count(*) AS symbol_count,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_outcome
FROM ranked GROUP BY ALL
