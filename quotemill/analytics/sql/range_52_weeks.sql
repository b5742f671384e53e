-- The closing range of the 364 days that end on each price.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
)
SELECT symbol, trade_date, close, max(close) OVER span AS high_52w, min(close) OVER span AS low_52w,
       coalesce(close > max(close) OVER earlier, false) AS is_new_high,
       coalesce(close < min(close) OVER earlier, false) AS is_new_low
FROM prices
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
       span AS (w RANGE INTERVAL 363 DAY PRECEDING),
       earlier AS (w RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
