-- The date dimension with the staged dates added.
SELECT * FROM dim_date
UNION ALL
SELECT strftime(date_value, '%Y%m%d')::BIGINT, date_value,
       year(date_value)::INT, month(date_value)::INT, day(date_value)::INT
FROM (SELECT date_value FROM stg_price EXCEPT SELECT date_value FROM dim_date)
