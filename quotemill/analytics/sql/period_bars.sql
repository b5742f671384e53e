-- Weekly and monthly bars.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
)
SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS day_count
FROM (SELECT *, unnest(['week', 'month']) AS period FROM prices) GROUP BY ALL
