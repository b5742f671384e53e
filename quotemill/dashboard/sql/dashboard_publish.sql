-- The rows of four pages, each numbered in its display order.
WITH prices AS (
    SELECT symbol, date_value, date_value::TIMESTAMPTZ AS row_time, close, volume,
           close::DOUBLE / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date_value), 0) - 1 AS change,
           max(date_value) OVER (PARTITION BY symbol) AS last_date,
           date_value BETWEEN '2025-01-02' AND '2025-11-28' AS is_selected
    FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
), shown AS (
    SELECT 'returns' AS page, symbol, row_time, change AS value, 1 AS direction, NULL AS most
    FROM prices WHERE last_date - date_value <= 180
    UNION ALL SELECT 'volume', symbol, row_time, coalesce(volume, 0), 1, NULL FROM prices WHERE is_selected
    UNION ALL SELECT 'quotes', symbol, row_time, close, -1, 20 FROM prices WHERE is_selected
    UNION ALL SELECT 'ticks', symbol, ts_utc, close, -1, 50
    FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id) WHERE ts_utc >= '2025-12-26 17:30:00'
)
SELECT page, symbol, row_time,
       row_number() OVER (PARTITION BY page, symbol ORDER BY direction * epoch_us(row_time))::INT AS position,
       value
FROM shown
QUALIFY most IS NULL OR position <= most
