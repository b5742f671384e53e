-- The intraday fact once all staged bars are merged into it, without its ids.
WITH loads AS (
    SELECT symbol, ts_utc, 1 AS load_no,
           max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
           sum(volume)::BIGINT AS volume
    FROM stg_price_intraday SEMI JOIN dim_symbol USING (symbol) GROUP BY ALL
)
SELECT symbol_id, ts_utc, open, high, low, close, volume
FROM (FROM fact_price_intraday_raw UNION ALL BY NAME FROM loads JOIN dim_symbol USING (symbol))
QUALIFY row_number() OVER (PARTITION BY symbol_id, ts_utc ORDER BY load_no DESC NULLS LAST) = 1
