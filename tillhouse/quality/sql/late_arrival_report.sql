WITH arrivals AS (
    SELECT *, run_date - order_date AS days FROM first_order_rows WHERE order_date IS NOT NULL
)
SELECT run_date, count(*) AS order_count, count(*) FILTER (days > 1) AS late_orders,
    coalesce(sum(total_value) FILTER (days > 1), 0)::DOUBLE AS late_revenue,
    count(DISTINCT order_date) FILTER (days > 1) AS restated_days,
    min(order_date) FILTER (days > 1) AS oldest_restated_date, max(days)::INT AS max_lag_days
FROM arrivals
GROUP BY run_date
