-- The rows that the payment histories add to staging, without their batch ids.
WITH paid AS (
    SELECT download_id, symbol,
           TRY_CAST(regexp_extract(payment.ex_time, '^\d{4}-\d\d-\d\d') AS DATE) AS ex_date,
           TRY_CAST(payment.amount::VARCHAR AS DECIMAL(38, 18)) AS dividend
    FROM (SELECT *, unnest(payments) AS payment FROM vendor_dividends)
    WHERE dividend IS NOT NULL AND ex_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)
SELECT *, 'quote_vendor' AS source, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS load_ts FROM paid
