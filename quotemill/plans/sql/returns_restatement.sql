-- The rows of the returns mart that the latest staged closes reach.
WITH stored AS (
    SELECT f.*, symbol, date_value AS trade_date
    FROM fact_price f JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
),
versions AS (
    SELECT symbol, trade_date, close, load_ts, false AS is_staged FROM stored
    UNION ALL SELECT symbol, date_value, close, load_ts, true FROM stg_price
),
prices AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY is_staged DESC, load_ts DESC, close DESC NULLS LAST
    ) = 1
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
SELECT symbol, trade_date, close, daily_return, log_return, sma_20, sma_50, vol_20d_annualized
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY bool_or(is_staged) OVER (w ROWS 49 PRECEDING)
