-- Each poll's last bar with its arrivals in staging within ten minutes.
SELECT poll_id, p.symbol, p.ts_utc, count(seq) AS match_count, min(staged_at) AS first_staged_at
FROM (SELECT *, bars[-1].ts_utc AS ts_utc FROM vendor_intraday) p
LEFT JOIN stg_price_intraday s ON s.symbol = p.symbol AND s.ts_utc = p.ts_utc
 AND staged_at BETWEEN polled_at - INTERVAL 10 MINUTE AND polled_at + INTERVAL 10 MINUTE
WHERE p.ts_utc IS NOT NULL GROUP BY ALL
