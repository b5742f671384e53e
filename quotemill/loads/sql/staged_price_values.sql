-- The rows that the daily frames add to staging, without their batch ids.
WITH cells AS (
    SELECT line, download_id, date_value, coalesce(cell.symbol, ticker) AS symbol,
           lower(cell.field) AS field, TRY_CAST(cell.value::VARCHAR AS DECIMAL(18, 6)) AS price,
           TRY_CAST(trunc(cell.value) AS BIGINT) AS whole
    FROM (SELECT *, unnest(cells) AS cell
          FROM (SELECT *, row_number() OVER () AS line FROM vendor_daily))
    WHERE date_value >= DATE '2024-01-01' AND date_value < DATE '2025-12-31'
),
downloaded AS (
    SELECT line, download_id, symbol, date_value,
           max(price) FILTER (field = 'open') AS open, max(price) FILTER (field = 'high') AS high,
           max(price) FILTER (field = 'low') AS low, max(price) FILTER (field = 'close') AS close,
           CASE WHEN bool_or(field = 'adj close') THEN max(price) FILTER (field = 'adj close')
                ELSE close END AS adj_close,
           max(whole) FILTER (field = 'volume') AS volume
    FROM cells WHERE symbol IS NOT NULL GROUP BY line, download_id, symbol, date_value
    HAVING coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
)
SELECT download_id, symbol, date_value, open, high, low, close, adj_close, volume,
       'quote_vendor' AS source
FROM downloaded
