-- Each symbol's bars of a day beside its end-of-day price.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
days AS (
    SELECT symbol, ts_utc::DATE AS trade_date, count(*) AS bar_count,
           max(high) AS bar_high, min(low) AS bar_low, sum(volume)::BIGINT AS bar_volume
    FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id) GROUP BY ALL
)
SELECT days.*, high AS daily_high, low AS daily_low, volume AS daily_volume, CASE
    WHEN date_sk IS NULL THEN 'no_daily_price'
    WHEN bar_high > high OR bar_low < low THEN 'outside_range'
    WHEN bar_volume > volume THEN 'excess_volume'
    ELSE 'ok' END AS status
FROM days LEFT JOIN prices USING (symbol, trade_date)
