-- Each symbol's deepest fall from an earlier peak.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE close > 0
),
peaks AS (
    SELECT *, max(close) OVER w AS peak
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
troughs AS (
    SELECT *, (1000000::DECIMAL(20) * close)::BIGINT / (1000000::DECIMAL(20) * peak)::BIGINT - 1
                  AS drawdown
    FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, trade_date) = 1
)
SELECT symbol, drawdown AS max_drawdown,
       (SELECT min(trade_date) FROM prices p
        WHERE p.symbol = t.symbol AND t.drawdown < 0 AND p.close = t.peak) AS peak_date,
       CASE WHEN drawdown < 0 THEN trade_date END AS trough_date,
       (SELECT min(trade_date) FROM prices p
        WHERE p.symbol = t.symbol AND t.drawdown < 0 AND p.close >= t.peak
          AND p.trade_date > t.trade_date) AS recovery_date
FROM troughs t
