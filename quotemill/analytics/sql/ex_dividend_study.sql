-- Mean returns on the five trading days before and after an ex-date.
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
numbered AS (
    SELECT *, row_number() OVER w AS n,
           growth - 1 - avg(growth - 1) OVER (PARTITION BY trade_date) AS excess
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT (r.n - e.n)::INT AS day_offset, count(*) AS event_count,
       avg(r.growth - 1) AS mean_return, avg(r.excess) AS mean_excess_return
FROM numbered e JOIN fact_dividend USING (symbol_id, date_sk)
JOIN numbered r ON r.symbol = e.symbol AND r.n BETWEEN e.n - 5 AND e.n + 5
WHERE r.growth IS NOT NULL GROUP BY ALL
