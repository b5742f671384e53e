-- The number of rows of each table and mart of a freshly filled warehouse.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
)
SELECT 'stg_price' AS object_name, 'staging' AS layer, count(*) AS row_count FROM stg_price
UNION ALL SELECT 'stg_dividend', 'staging', count(*) FROM stg_dividend
UNION ALL SELECT 'stg_price_intraday', 'staging', count(*) FROM stg_price_intraday
UNION ALL SELECT 'dim_symbol', 'dimension', count(*) FROM dim_symbol
UNION ALL SELECT 'dim_date', 'dimension', count(*) FROM dim_date
UNION ALL SELECT 'fact_price', 'fact', count(*) FROM fact_price
UNION ALL SELECT 'fact_dividend', 'fact', count(*) FROM fact_dividend
UNION ALL SELECT 'fact_price_intraday_raw', 'fact', count(*) FROM fact_price_intraday_raw
UNION ALL SELECT 'vw_price_daily', 'mart', count(*) FROM prices
UNION ALL SELECT 'mv_returns_daily', 'mart', count(*) FROM prices
UNION ALL SELECT 'vw_dividend_daily', 'mart', count(*)
FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
UNION ALL SELECT 'vw_intraday_last_30m', 'mart', count(*)
FROM bars WHERE ts_utc >= TIMESTAMPTZ '2025-12-26 18:30:00+00'
UNION ALL SELECT 'mv_intraday_ohlcv_5m', 'mart',
       count(DISTINCT (symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc)))
FROM bars JOIN dim_date ON date_value = ts_utc::DATE
