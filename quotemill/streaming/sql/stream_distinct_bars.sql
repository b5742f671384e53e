-- The first of all identical copies of each staged bar.
SELECT seq, symbol, ts_utc, open, high, low, close, volume, staged_at
FROM stg_price_intraday
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts_utc, open, high, low, close, volume)
