-- The gaps between a symbol's dividends that are at least one and a half times its usual gap.
WITH gaps AS (
    SELECT symbol, lag(date_value) OVER (PARTITION BY symbol ORDER BY date_value) AS prev_ex_date,
           date_value AS next_ex_date
    FROM fact_dividend JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_sk)
    WHERE dividend > 0
),
rhythms AS (
    SELECT symbol, floor(median(next_ex_date - prev_ex_date))::INT AS usual_days
    FROM gaps GROUP BY symbol HAVING count(prev_ex_date) >= 3
)
SELECT symbol, prev_ex_date, next_ex_date, usual_days,
       round((next_ex_date - prev_ex_date) / usual_days)::INT - 1 AS missing_payments,
       prev_ex_date + usual_days AS expected_date
FROM gaps JOIN rhythms USING (symbol)
WHERE 2 * (next_ex_date - prev_ex_date) >= 3 * usual_days
