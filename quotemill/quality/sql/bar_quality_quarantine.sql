-- The implausible staged bars, with the first rule that each breaks.
SELECT seq, symbol, ts_utc, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN ts_utc <> date_trunc('minute', ts_utc) THEN 'off_minute'
    WHEN ts_utc > staged_at THEN 'from_future' END AS reason
FROM stg_price_intraday WHERE reason IS NOT NULL
