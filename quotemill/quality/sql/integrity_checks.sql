-- The violations of each rule in staging and the facts.
WITH checked AS (
    SELECT 'stg_price' AS table_name, [batch_id, symbol, date_value::VARCHAR] AS key,
           true AS has_value,
           symbol IN (SELECT symbol FROM dim_symbol) AS symbol_known,
           date_value IN (SELECT date_value FROM dim_date) AS date_known
    FROM stg_price
    UNION ALL
    SELECT 'stg_dividend', [batch_id, symbol, ex_date::VARCHAR], dividend IS NOT NULL,
           symbol IN (SELECT symbol FROM dim_symbol), ex_date IN (SELECT date_value FROM dim_date)
    FROM stg_dividend
    UNION ALL
    SELECT 'stg_price_intraday', [symbol, ts_utc::VARCHAR], true,
           symbol IN (SELECT symbol FROM dim_symbol), true
    FROM stg_price_intraday
    UNION ALL
    SELECT 'fact_price', [symbol_id::VARCHAR, date_sk::VARCHAR], true,
           symbol_id IN (SELECT symbol_id FROM dim_symbol),
           date_sk IN (SELECT date_sk FROM dim_date)
    FROM fact_price
    UNION ALL
    SELECT 'fact_dividend', [symbol_id::VARCHAR, date_sk::VARCHAR], dividend IS NOT NULL,
           symbol_id IN (SELECT symbol_id FROM dim_symbol),
           date_sk IN (SELECT date_sk FROM dim_date)
    FROM fact_dividend
    UNION ALL
    SELECT 'fact_price_intraday_raw', [symbol_id::VARCHAR, ts_utc::VARCHAR], true,
           symbol_id IN (SELECT symbol_id FROM dim_symbol), true
    FROM fact_price_intraday_raw
),
totals AS (
    SELECT table_name, count(key) AS checked_rows,
           count(*) FILTER (list_count(key) < len(key) OR NOT has_value) AS not_null,
           count(key) - count(DISTINCT key) AS "unique",
           count(*) FILTER (NOT symbol_known) AS symbol_known,
           CASE WHEN table_name NOT LIKE '%intraday%' THEN count(*) FILTER (NOT date_known) END
               AS date_known
    FROM unnest(['stg_price', 'stg_dividend', 'stg_price_intraday',
                 'fact_price', 'fact_dividend', 'fact_price_intraday_raw']) AS names(table_name)
    LEFT JOIN checked USING (table_name) GROUP BY table_name
)
SELECT table_name, rule, checked_rows, violations
FROM totals UNPIVOT (violations FOR rule IN (not_null, "unique", symbol_known, date_known))
