WITH months AS (
    SELECT store_name, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
        $total(total_value) AS revenue
    FROM dim_order
    GROUP BY 1, 2
)
SELECT own.store_name, own.month_start, own.order_count, own.revenue::DOUBLE AS revenue,
    earlier.revenue::DOUBLE AS previous_revenue,
    CASE WHEN earlier.revenue > 0 THEN (own.revenue - earlier.revenue) / earlier.revenue END AS revenue_growth
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.store_name IS NOT DISTINCT FROM own.store_name
    AND earlier.month_start + INTERVAL 1 YEAR = own.month_start
