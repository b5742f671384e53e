-- Each symbol's last 180 days of returns, computed on all its history.
WITH prices AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
ratios AS (
    SELECT *, close::DOUBLE / nullif(lag(close) OVER w, 0)::DOUBLE AS ratio
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
returns AS (
    SELECT *, ratio - 1 AS daily_return, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
           avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
           avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50,
           sqrt(252) * stddev_samp(ratio - 1) OVER (w ROWS 19 PRECEDING) AS vol_20d_annualized
    FROM ratios WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close, adj_close,
       daily_return, log_return, sma_20, sma_50, vol_20d_annualized,
       100 * daily_return AS daily_return_pct, 100 * vol_20d_annualized AS vol_20d_pct
FROM returns r
WHERE trade_date >= (SELECT max(trade_date) - 180 FROM prices p WHERE p.symbol = r.symbol)
