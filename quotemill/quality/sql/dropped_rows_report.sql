-- The staged rows that the key lookups would drop.
WITH staged AS (
    SELECT 'stg_price' AS table_name, symbol, date_value AS day FROM stg_price
    UNION ALL SELECT 'stg_dividend', symbol, ex_date FROM stg_dividend
    UNION ALL SELECT 'stg_price_intraday', symbol, ts_utc::DATE FROM stg_price_intraday
),
spellings AS (
    SELECT symbol,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS spelling
    FROM (SELECT symbol FROM staged UNION SELECT symbol FROM dim_symbol)
),
judged AS (
    SELECT *, CASE
        WHEN symbol IN (SELECT symbol FROM dim_symbol) THEN CASE
            WHEN table_name <> 'stg_price_intraday' AND day NOT IN (SELECT date_value FROM dim_date)
            THEN 'unknown_date' END
        WHEN spelling IN (SELECT spelling FROM spellings JOIN dim_symbol USING (symbol))
        THEN 'misspelt_symbol'
        ELSE 'unknown_symbol' END AS reason
    FROM staged JOIN spellings USING (symbol)
)
SELECT table_name, symbol, reason, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
