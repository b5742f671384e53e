-- Each symbol's rows and total in the three views, before and after staging is loaded.
WITH staged AS (
    SELECT *, min(load_ts) OVER (PARTITION BY view_name, batch_id) AS first_staged
    FROM (
        SELECT 'vw_dividend_daily' AS view_name, batch_id, load_ts, symbol, ex_date AS date_value,
               dividend AS value
        FROM stg_dividend
        UNION ALL SELECT 'vw_price_daily', batch_id, load_ts, symbol, date_value, close FROM stg_price
    )
),
known AS (
    SELECT *, count(*) OVER (PARTITION BY view_name, batch_id, symbol, date_value) AS copies
    FROM staged SEMI JOIN dim_symbol USING (symbol) SEMI JOIN dim_date USING (date_value)
),
loaded AS (
    SELECT view_name, symbol, date_value::TIMESTAMPTZ AS moment, value, first_staged, batch_id
    FROM known QUALIFY max(copies) OVER (PARTITION BY view_name, batch_id) = 1
    UNION ALL
    SELECT 'vw_intraday_last_30m', symbol, ts_utc, max(close), min(staged_at), ''
    FROM stg_price_intraday SEMI JOIN dim_symbol USING (symbol) GROUP BY symbol, ts_utc
),
stored AS (
    SELECT 'vw_dividend_daily' AS view_name, symbol, date_value::TIMESTAMPTZ AS moment, dividend AS value
    FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    UNION ALL SELECT 'vw_price_daily', symbol, date_value, close
    FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    UNION ALL SELECT 'vw_intraday_last_30m', symbol, ts_utc, close
    FROM fact_price_intraday_raw JOIN dim_symbol USING (symbol_id)
),
readings AS (
    SELECT 'before' AS phase, TIMESTAMPTZ '2025-12-26 18:30:00' AS window_start, * FROM stored
    UNION ALL
    SELECT 'after', '2025-12-30 15:30:00', view_name, symbol, moment, value
    FROM (FROM stored UNION ALL BY NAME FROM loaded)
    QUALIFY row_number() OVER (
        PARTITION BY view_name, symbol, moment ORDER BY first_staged DESC NULLS LAST, batch_id DESC) = 1
)
SELECT phase, view_name, symbol, count(*) AS row_count, sum(value)::DECIMAL(38, 18) AS value_sum
FROM readings
WHERE view_name != 'vw_intraday_last_30m' OR moment >= window_start::TIMESTAMPTZ
GROUP BY ALL
