WITH met AS (
    SELECT order_timestamp AS ts, 1 AS source, row_no FROM silver_posts
    UNION ALL
    SELECT assignment_timestamp, 2, row_no FROM silver_staff_assignment
)
SELECT $hour_key(ts) AS time_id, ts, ts::DATE AS order_date, year(ts)::INT AS order_year,
    month(ts)::INT AS order_month, monthname(ts) AS order_month_name, day(ts)::INT AS order_day,
    hour(ts)::INT AS order_hour, $hour_bucket(ts) AS order_hour_bucket,
    (isodow(ts) - 1)::INT AS order_weekday, dayname(ts) AS order_weekday_name,
    isodow(ts) > 5 AS is_weekend
FROM met
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', ts) ORDER BY source, row_no) = 1
