-- The first bar per symbol, day and direction that is 3% off the previous close.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
compared AS (
    SELECT b.symbol, ts_utc::DATE AS bar_date,
           CASE WHEN b.close >= 1.03 * p.close::DECIMAL(24, 6) THEN 'up'
                WHEN b.close <= 0.97 * p.close::DECIMAL(24, 6) THEN 'down' END AS direction,
           seq, ts_utc, b.close, p.close AS prev_close
    FROM stg_price_intraday b
    ASOF JOIN prices p ON b.symbol = p.symbol AND ts_utc::DATE > trade_date
    WHERE b.close > 0
)
SELECT *, 100 * (close - prev_close)::DOUBLE / prev_close::DOUBLE AS change_pct
FROM compared WHERE direction IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, bar_date, direction)
