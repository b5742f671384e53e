-- Each symbol's volatility per day, from five-minute returns.
WITH bars AS (
    SELECT f.*, symbol FROM fact_price_intraday_raw f JOIN dim_symbol USING (symbol_id)
),
closes AS (
    SELECT symbol, ts_utc::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS ts_5m,
           arg_max(close, ts_utc)::DOUBLE AS price
    FROM bars WHERE close > 0 GROUP BY ALL
),
returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY ts_5m))
                  AS log_return
    FROM closes
)
SELECT symbol, trade_date, count(*) AS return_count,
       sqrt(252 * sum(log_return * log_return)) AS realized_vol_annualized
FROM returns WHERE log_return IS NOT NULL GROUP BY ALL
