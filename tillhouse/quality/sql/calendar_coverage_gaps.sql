SELECT 'assignments_vs_posts' AS check_name, assignment_time_id AS time_id, count(*) AS row_count,
    $total(total_value)::DOUBLE AS amount
FROM fact_staff_orders ANTI JOIN fact_orders_time ON assignment_time_id = fact_orders_time.time_id
WHERE assignment_time_id IS NOT NULL
GROUP BY assignment_time_id
UNION ALL
SELECT 'orders_vs_dim_time', time_id, count(*), $total(total_value)::DOUBLE
FROM dim_order ANTI JOIN dim_time USING (time_id)
GROUP BY time_id
