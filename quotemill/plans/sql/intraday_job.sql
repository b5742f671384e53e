-- The candle mart once all staged bars are merged into the fact as one load.
WITH stored AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
loads AS (
    SELECT symbol, ts_utc, 1 AS load_no,
           max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
           sum(volume)::BIGINT AS volume
    FROM stg_price_intraday SEMI JOIN dim_symbol USING (symbol) GROUP BY ALL
),
bars AS (
    SELECT * FROM (FROM stored UNION ALL BY NAME FROM loads)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts_utc ORDER BY load_no DESC NULLS LAST) = 1
),
candles AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m,
           first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
           last(close ORDER BY ts_utc) AS close_5m, sum(volume)::BIGINT AS volume_5m
    FROM bars GROUP BY ALL
)
SELECT symbol_id, symbol, date_sk, date_value AS trade_date,
       ts_5m, open_5m, high_5m, low_5m, close_5m, volume_5m
FROM candles JOIN dim_symbol USING (symbol) JOIN dim_date ON date_value = ts_5m::DATE
