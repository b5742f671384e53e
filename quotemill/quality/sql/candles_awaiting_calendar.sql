-- The intraday data of the days that the date dimension lacks.
WITH pairs AS (
    SELECT symbol, ts_utc FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id)
    UNION SELECT symbol, ts_utc FROM stg_price_intraday JOIN dim_symbol USING (symbol)
)
SELECT ts_utc::DATE AS bar_date, count(DISTINCT symbol) AS symbol_count, count(*) AS bar_count,
       count(DISTINCT (symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc))) AS candle_count
FROM pairs WHERE ts_utc::DATE NOT IN (SELECT date_value FROM dim_date) GROUP BY ALL
