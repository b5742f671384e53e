-- The runs of trading days without a close inside each symbol's history.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close IS NOT NULL
),
steps AS (
    SELECT symbol, trade_date, lead(trade_date) OVER w AS next_date
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, min(date_value) AS gap_start, max(date_value) AS gap_end, count(*) AS missing_days
FROM steps JOIN dim_date ON date_value > trade_date AND date_value < next_date
GROUP BY symbol, trade_date
