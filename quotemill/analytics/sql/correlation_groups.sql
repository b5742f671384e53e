-- The groups that chains of strong correlations connect, by brute force.
WITH RECURSIVE prices AS (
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
    SELECT symbol, trade_date, ln(growth) AS log_return FROM moves WHERE growth IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 250
),
links AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
           corr(a.log_return, b.log_return) AS correlation
    FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL HAVING common_days >= 250 AND correlation >= 0.7 AND isfinite(correlation)
),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM returns
    UNION SELECT symbol, symbol_b FROM reached JOIN links ON symbol_a = other
)
SELECT *, count(*) OVER (PARTITION BY group_symbol) AS group_size,
       (SELECT count(*) FROM links WHERE symbol_a = symbol) AS link_count
FROM (SELECT symbol, min(other) AS group_symbol FROM reached GROUP BY symbol)
