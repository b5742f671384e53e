-- Each symbol's last quote of the reporting period against the one before.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE date_value BETWEEN DATE '2025-01-02' AND DATE '2025-11-28'
),
compared AS (
    SELECT *, lag(close) OVER w AS prev_close
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY lead(trade_date) OVER w IS NULL AND row_number() OVER w > 1
)
SELECT symbol, trade_date AS last_date, close AS last_close, prev_close,
       (close::DECIMAL(19, 6) - prev_close)::DECIMAL(19, 6) AS change_abs,
       100 * change_abs::DOUBLE / nullif(prev_close, 0)::DOUBLE AS change_pct,
       volume AS last_volume,
       close::DECIMAL(38, 2)::VARCHAR AS close_label,
       replace(format('{:,}', volume), ',', ' ') AS volume_label,
       strftime(trade_date, '%Y-%m-%d') AS date_label
FROM compared
