-- What becomes of each staged batch of prices and dividends.
WITH staged AS (
    SELECT 'fact_price' AS target, batch_id, load_ts, symbol, date_value FROM stg_price
    UNION ALL SELECT 'fact_dividend', batch_id, load_ts, symbol, ex_date FROM stg_dividend
),
dates AS (
    SELECT date_sk, date_value FROM dim_date
    UNION SELECT strftime(date_value, '%Y%m%d')::BIGINT, date_value FROM stg_price
),
stored AS (
    SELECT target, symbol, date_value, true AS is_stored
    FROM (SELECT 'fact_price' AS target, symbol_id, date_sk FROM fact_price
          UNION ALL SELECT 'fact_dividend', symbol_id, date_sk FROM fact_dividend)
    JOIN dim_symbol USING (symbol_id) JOIN dates USING (date_sk)
),
looked_up AS (
    SELECT *, symbol IN (SELECT symbol FROM dim_symbol UNION SELECT symbol FROM stg_price)
              AND date_value IN (SELECT date_value FROM dates) AS is_known,
           count(*) OVER (PARTITION BY target, batch_id, symbol, date_value) AS copies
    FROM staged LEFT JOIN stored USING (target, symbol, date_value)
),
batched AS (
    SELECT *, min(load_ts) OVER batch AS first_staged,
           bool_or(is_known AND copies > 1) OVER batch AS is_refused
    FROM looked_up WINDOW batch AS (PARTITION BY target, batch_id)
),
judged AS (
    SELECT *, is_known AND NOT is_refused AS loads,
           is_stored IS TRUE OR row_number() OVER (
               PARTITION BY target, symbol, date_value, is_refused ORDER BY first_staged, batch_id
           ) > 1 AS was_there
    FROM batched
)
SELECT target, batch_id, CASE WHEN is_refused THEN 'refused' ELSE 'loaded' END AS status,
       count(*) AS staged_rows, count(*) FILTER (NOT is_known) AS dropped_rows,
       count(*) FILTER (loads AND NOT was_there) AS inserted_rows,
       count(*) FILTER (loads AND was_there) AS updated_rows
FROM judged GROUP BY ALL
