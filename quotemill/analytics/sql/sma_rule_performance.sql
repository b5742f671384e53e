-- Holding only while the 20-day average is above the 50-day one, against always.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
tested AS (
    SELECT *, close::DOUBLE / (lag(close) OVER w)::DOUBLE AS growth,
           5 * sum(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
           > 2 * sum(close) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS is_held
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER w > 50
),
steps AS (
    SELECT *, lag(is_held) OVER w AS was_held
    FROM tested WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, count(*) AS test_days, count(*) FILTER (is_held) AS held_days,
       count(*) FILTER (is_held AND was_held IS NOT TRUE) AS entries,
       coalesce(product(growth) FILTER (is_held), 1) AS rule_growth, product(growth) AS hold_growth
FROM steps GROUP BY symbol
