-- The known bars that staging holds more than once.
SELECT symbol_id, symbol, ts_utc, count(*) AS staged_rows, min(seq) AS first_seq,
       max(seq) AS last_seq, bool_or(intraday_id IS NOT NULL) AS is_stored
FROM stg_price_intraday JOIN dim_symbol USING (symbol)
LEFT JOIN fact_price_intraday_raw USING (symbol_id, ts_utc)
GROUP BY ALL HAVING count(*) > 1
