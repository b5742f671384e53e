-- The runs of five or more consecutive prices with the same close.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date) AS island
    FROM prices
)
SELECT symbol, min(trade_date) AS run_start, max(trade_date) AS run_end, close,
       count(*) AS day_count, coalesce(sum(volume), 0)::BIGINT AS volume
FROM islands WHERE close IS NOT NULL GROUP BY symbol, close, island HAVING count(*) >= 5
