-- The log of the runs that the staged rows were due for.
WITH staged AS (
    SELECT *, min(load_ts) OVER (PARTITION BY kind, batch_id) AS arrived
    FROM (
        SELECT 'nightly' AS job, 'price' AS kind, batch_id, load_ts, symbol, date_value AS day FROM stg_price
        UNION ALL SELECT 'nightly', 'dividend', batch_id, load_ts, symbol, ex_date FROM stg_dividend
    )
    UNION ALL BY NAME
    SELECT 'intraday' AS job, 'bar' AS kind, symbol, ts_utc, staged_at AS arrived FROM stg_price_intraday
),
timetable AS (
    SELECT job, timezone('Europe/Warsaw', day + to_minutes(minute)) AS run_at
    FROM (SELECT DISTINCT arrived::DATE + ahead::INT AS day FROM staged, range(6) AS days(ahead)),
         (SELECT 'intraday' AS job, unnest(range(900, 1380, 5)) AS minute UNION ALL SELECT 'nightly', 1410)
    WHERE isodow(day) <= 5
),
due AS (
    SELECT s.*, run_at FROM staged s ASOF JOIN timetable t ON s.job = t.job AND arrived < run_at
),
symbols AS (
    SELECT symbol, min(run_at) AS symbol_from
    FROM (SELECT symbol, run_at FROM due WHERE kind = 'price'
          UNION ALL SELECT symbol, '-infinity'::TIMESTAMPTZ FROM dim_symbol)
    GROUP BY symbol
),
dates AS (
    SELECT day, arg_min(date_sk, run_at) AS date_sk, min(run_at) AS day_from
    FROM (SELECT day, strftime(day, '%Y%m%d')::BIGINT AS date_sk, run_at FROM due WHERE kind = 'price'
          UNION ALL SELECT date_value, date_sk, '-infinity'::TIMESTAMPTZ FROM dim_date)
    GROUP BY day
),
judged AS (
    SELECT job, run_at, kind, batch_id, symbol, coalesce(date_sk, epoch_us(ts_utc)) AS place,
           (symbol_from <= run_at AND (kind = 'bar' OR day_from <= run_at)) IS TRUE AS is_known
    FROM due LEFT JOIN symbols USING (symbol) LEFT JOIN dates USING (day)
),
refused AS (
    SELECT kind, batch_id FROM judged WHERE is_known AND kind != 'bar'
    GROUP BY kind, batch_id, symbol, place HAVING count(*) > 1
),
stored AS (
    SELECT 'price' AS kind, symbol_id, date_sk AS place FROM fact_price
    UNION ALL SELECT 'dividend', symbol_id, date_sk FROM fact_dividend
    UNION ALL SELECT 'bar', symbol_id, epoch_us(ts_utc) FROM fact_price_intraday_raw
),
facts AS (
    SELECT kind, symbol, orphan, place, min(run_at) AS since
    FROM (
        SELECT kind, symbol, NULL AS orphan, place, run_at
        FROM judged ANTI JOIN refused USING (kind, batch_id) WHERE is_known
        UNION ALL SELECT kind, symbol, if(symbol IS NULL, symbol_id, NULL), place, '-infinity'::TIMESTAMPTZ
        FROM stored LEFT JOIN dim_symbol USING (symbol_id)
    )
    GROUP BY ALL
),
growth AS (
    SELECT kind, since, count(*) AS added
    FROM (
        SELECT kind, since FROM facts
        UNION ALL SELECT 'candle', greatest(min(since), min(day_from))
        FROM facts JOIN dates ON day = make_timestamp(place)::DATE
        WHERE kind = 'bar' AND symbol IS NOT NULL
        GROUP BY symbol, time_bucket(INTERVAL 5 MINUTE, make_timestamp(place))
    )
    GROUP BY ALL
)
SELECT job, run_at, staged_rows, dropped_rows,
       sum(if(kind = 'price', added, 0))::BIGINT AS price_rows,
       sum(if(kind = 'dividend', added, 0))::BIGINT AS dividend_rows,
       sum(if(kind = 'bar', added, 0))::BIGINT AS bar_rows,
       sum(if(kind = 'candle', added, 0))::BIGINT AS candle_rows
FROM (
    SELECT job, run_at, count(*) AS staged_rows, count(*) FILTER (NOT is_known) AS dropped_rows
    FROM judged GROUP BY ALL
) LEFT JOIN growth ON since <= run_at
GROUP BY ALL
