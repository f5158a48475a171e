WITH delays AS (
    SELECT store_name, date_trunc('month', order_date)::DATE AS month_start,
        date_diff('second', order_timestamp, (
            SELECT min(assignment_timestamp)
            FROM silver_staff_assignment a
            WHERE a.order_id = o.order_id AND staff_id IS NOT NULL AND assignment_timestamp >= order_timestamp
        )) AS delay
    FROM dim_order o
)
SELECT store_name, month_start, count(*) AS order_count, count(delay) AS assigned_orders,
    avg(delay) AS mean_seconds,
    list(delay ORDER BY delay NULLS LAST)[(assigned_orders + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay NULLS LAST)[(assigned_orders * 9 + 9) // 10] AS p90_seconds
FROM delays
GROUP BY 1, 2
