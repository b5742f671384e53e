-- The dividend fact once all staged batches are loaded, without its ids.
WITH kept AS (
    SELECT s.*, symbol_id, date_sk
    FROM (SELECT *, min(load_ts) OVER (PARTITION BY batch_id) AS first_staged FROM stg_dividend) s
    JOIN dim_symbol USING (symbol) JOIN dim_date ON date_value = ex_date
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
SELECT symbol_id, date_sk, ex_date, dividend, load_ts
FROM fact_dividend ANTI JOIN loaded USING (symbol_id, date_sk)
UNION ALL
SELECT symbol_id, date_sk, ex_date, dividend, TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM loaded
