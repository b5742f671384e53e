-- Each bar against its symbol's latest earlier daily close.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
)
SELECT b.symbol, ts_utc, b.close, trade_date AS prev_date, p.close AS prev_close,
       100 * (b.close::DECIMAL(19, 6) - p.close)::DOUBLE / p.close::DOUBLE AS change_pct
FROM bars b ASOF LEFT JOIN prices p ON b.symbol = p.symbol AND ts_utc::DATE > trade_date
