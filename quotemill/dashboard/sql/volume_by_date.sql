-- Volume by date and symbol, with each date's total.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE date_value BETWEEN DATE '2025-01-02' AND DATE '2025-11-28'
)
SELECT *, (sum(volume) OVER (PARTITION BY trade_date))::BIGINT AS date_volume
FROM (SELECT trade_date, symbol, coalesce(sum(volume), 0)::BIGINT AS volume
      FROM prices GROUP BY ALL)
