-- The dividend mart once the vendor's payment histories are loaded.
WITH paid AS (
    SELECT download_id, symbol,
           TRY_CAST(regexp_extract(payment.ex_time, '^\d{4}-\d\d-\d\d') AS DATE) AS ex_date,
           TRY_CAST(payment.amount::VARCHAR AS DECIMAL(38, 18)) AS dividend
    FROM (SELECT *, unnest(payments) AS payment FROM vendor_dividends)
    WHERE dividend IS NOT NULL AND ex_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
kept AS (
    SELECT download_id, symbol_id, date_sk, dividend
    FROM paid JOIN dim_symbol USING (symbol) JOIN dim_date ON date_value = ex_date
),
refused AS (
    SELECT download_id FROM kept GROUP BY download_id, symbol_id, date_sk HAVING count(*) > 1
),
versions AS (
    SELECT * FROM kept ANTI JOIN refused USING (download_id)
    UNION ALL SELECT NULL, symbol_id, date_sk, dividend FROM fact_dividend
)
SELECT symbol_id, symbol, name, date_sk, date_value AS ex_date, dividend
FROM versions JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
QUALIFY row_number() OVER (PARTITION BY symbol_id, date_sk ORDER BY download_id DESC NULLS LAST) = 1
