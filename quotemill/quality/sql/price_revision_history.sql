-- The versions of each staged close, with their periods of validity.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
observations AS (
    SELECT symbol, date_value, load_ts, batch_id, close FROM stg_price
    UNION ALL SELECT p.symbol, trade_date, p.load_ts, NULL, p.close
    FROM prices p SEMI JOIN stg_price s ON s.symbol = p.symbol AND date_value = trade_date
),
changes AS (
    SELECT *, row_number() OVER w AS position FROM observations
    WINDOW w AS (
        PARTITION BY symbol, date_value ORDER BY load_ts, batch_id NULLS FIRST, close NULLS FIRST
    )
    QUALIFY position = 1 OR close IS DISTINCT FROM lag(close) OVER w
)
SELECT symbol, date_value, (row_number() OVER w)::INT AS version, close,
       load_ts AS valid_from, lead(load_ts) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, date_value ORDER BY position)
