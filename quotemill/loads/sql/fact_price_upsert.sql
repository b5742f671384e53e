-- The price fact once all staged batches are loaded.
WITH kept AS (
    SELECT s.*, symbol_id, date_sk
    FROM (SELECT *, min(load_ts) OVER (PARTITION BY batch_id) AS first_staged FROM stg_price) s
    JOIN dim_symbol USING (symbol) JOIN dim_date USING (date_value)
),
refused AS (
    SELECT batch_id FROM kept GROUP BY batch_id, symbol_id, date_sk HAVING count(*) > 1
),
loaded AS (
    SELECT * FROM kept ANTI JOIN refused USING (batch_id)
    QUALIFY row_number() OVER (
        PARTITION BY symbol_id, date_sk ORDER BY first_staged DESC, batch_id DESC
    ) = 1
)
SELECT * FROM fact_price ANTI JOIN loaded USING (symbol_id, date_sk)
UNION ALL
SELECT symbol_id, date_sk, date_value, open, high, low, close, adj_close, volume,
       TIMESTAMPTZ '2026-01-01 00:00:00+00'
FROM loaded
