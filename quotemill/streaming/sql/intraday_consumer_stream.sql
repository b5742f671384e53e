-- The bar of each valid message of the tick topic, once.
WITH texts AS (
    SELECT DISTINCT msg_partition, msg_offset, TRY(decode(msg_value)) AS text FROM tick_messages
),
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts
),
decoded AS (
    SELECT *, doc ->> '$.symbol' AS symbol, TRY_CAST(doc ->> '$.ts_utc' AS TIMESTAMPTZ) AS ts_utc,
           TRY_CAST(doc ->> '$.open' AS DECIMAL(18, 6)) AS open,
           TRY_CAST(doc ->> '$.high' AS DECIMAL(18, 6)) AS high,
           TRY_CAST(doc ->> '$.low' AS DECIMAL(18, 6)) AS low,
           TRY_CAST(doc ->> '$.close' AS DECIMAL(18, 6)) AS close,
           TRY_CAST(doc ->> '$.volume' AS BIGINT) AS volume
    FROM documents
)
SELECT msg_partition, msg_offset, symbol, ts_utc, open, high, low, close, volume
FROM decoded
WHERE json_type(doc, '$.symbol') = 'VARCHAR' AND ts_utc IS NOT NULL
  AND regexp_full_match(
      doc ->> '$.ts_utc',
      '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)'
  )
  AND ((doc ->> '$.open') IS NULL
       OR open IS NOT NULL AND json_type(doc, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
  AND ((doc ->> '$.high') IS NULL
       OR high IS NOT NULL AND json_type(doc, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
  AND ((doc ->> '$.low') IS NULL
       OR low IS NOT NULL AND json_type(doc, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
  AND ((doc ->> '$.close') IS NULL
       OR close IS NOT NULL AND json_type(doc, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
  AND ((doc ->> '$.volume') IS NULL
       OR volume IS NOT NULL AND json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT'))
