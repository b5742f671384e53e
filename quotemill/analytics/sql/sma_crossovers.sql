-- The days on which the 20-day average crosses the 50-day average.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
averages AS (
    SELECT *, avg(close) OVER short AS sma_20, avg(close) OVER long AS sma_50,
           coalesce(sum(close) OVER short * count(close) OVER long
                    > sum(close) OVER long * count(close) OVER short, false) AS is_above
    FROM prices
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
           short AS (w ROWS 19 PRECEDING), long AS (w ROWS 49 PRECEDING)
)
SELECT symbol, trade_date, CASE WHEN is_above THEN 'up' ELSE 'down' END AS direction,
       close, sma_20, sma_50
FROM averages WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER w > 50 AND is_above <> lag(is_above) OVER w
