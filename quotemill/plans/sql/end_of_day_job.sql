-- The returns mart once the vendor's daily frames are loaded.
WITH cells AS (
    SELECT line, download_id, date_value, coalesce(cell.symbol, ticker) AS symbol,
           lower(cell.field) AS field, TRY_CAST(cell.value::VARCHAR AS DECIMAL(18, 6)) AS price,
           TRY_CAST(trunc(cell.value) AS BIGINT) AS whole
    FROM (SELECT *, unnest(cells) AS cell
          FROM (SELECT *, row_number() OVER () AS line FROM vendor_daily))
    WHERE date_value >= DATE '2024-01-01' AND date_value < DATE '2025-12-31'
),
downloaded AS (
    SELECT line, download_id, symbol, date_value,
           max(price) FILTER (field = 'open') AS open, max(price) FILTER (field = 'high') AS high,
           max(price) FILTER (field = 'low') AS low, max(price) FILTER (field = 'close') AS close,
           CASE WHEN bool_or(field = 'adj close') THEN max(price) FILTER (field = 'adj close')
                ELSE close END AS adj_close,
           max(whole) FILTER (field = 'volume') AS volume
    FROM cells WHERE symbol IS NOT NULL GROUP BY line, download_id, symbol, date_value
    HAVING coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
),
refused AS (
    SELECT download_id FROM downloaded GROUP BY download_id, symbol, date_value HAVING count(*) > 1
),
dates AS (
    SELECT date_sk, date_value FROM dim_date
    UNION SELECT strftime(date_value, '%Y%m%d')::BIGINT, date_value FROM downloaded
),
versions AS (
    SELECT symbol, date_value, close, adj_close, download_id
    FROM downloaded ANTI JOIN refused USING (download_id)
    UNION ALL SELECT symbol, date_value, close, adj_close, NULL
    FROM fact_price JOIN dim_symbol USING (symbol_id) JOIN dates USING (date_sk)
),
prices AS (
    SELECT *, date_value AS trade_date FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date_value ORDER BY download_id DESC NULLS LAST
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
SELECT symbol, trade_date, close, adj_close,
       daily_return, log_return, sma_20, sma_50, vol_20d_annualized
FROM returns
