-- Five-minute candles of the stored bars, on the dates of the date dimension.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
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
