WITH facts AS (
    SELECT 'fact_order_items' AS table_name, row_no, order_id, order_item_id AS grain, NULL AS hour,
        coalesce(line_total, 0) AS amount, true AS has_staff, true AS has_time
    FROM line_rows
    UNION ALL
    SELECT 'fact_orders_time', min(row_no), order_id, NULL, $hour_key(order_timestamp), NULL, true,
        $hour_key(order_timestamp) IN (SELECT time_id FROM dim_time)
    FROM silver_posts
    GROUP BY order_id, order_timestamp
    UNION ALL
    SELECT 'fact_staff_orders', row_no, order_id, staff_id, $hour_key(assignment_timestamp),
        coalesce(total_value, 0), staff_id IN (SELECT staff_id FROM dim_staff),
        $hour_key(assignment_timestamp) IN (SELECT time_id FROM dim_time)
    FROM silver_staff_assignment
), faulted AS (
    SELECT *,
        CASE
            WHEN (order_id IN (SELECT order_id FROM dim_order)) IS NOT TRUE THEN 'no_order'
            WHEN has_staff IS NOT TRUE THEN 'no_staff'
            WHEN has_time IS NOT TRUE THEN 'no_time'
        END AS fault
    FROM facts
), judged AS (
    SELECT table_name, order_id, hour, amount,
        coalesce(fault, if(row_number() OVER same_grain > 1, 'repeated', 'published')) AS outcome
    FROM faulted
    WINDOW same_grain AS (PARTITION BY table_name, fault, order_id, grain ORDER BY row_no)
    UNION ALL SELECT 'dim_order', order_id, time_id, coalesce(total_value, 0), 'published' FROM dim_order
    UNION ALL SELECT 'dim_time', NULL, time_id, NULL, 'published' FROM dim_time
    UNION ALL SELECT 'dim_staff', NULL, NULL, NULL, 'published' FROM dim_staff
)
SELECT table_name, outcome, count(*) AS row_count,
    CASE WHEN table_name NOT IN ('dim_time', 'dim_staff') THEN count(DISTINCT order_id) END AS order_count,
    CASE WHEN table_name NOT IN ('fact_order_items', 'dim_staff') THEN count(DISTINCT hour) END AS hour_count,
    sum(amount)::DOUBLE AS amount
FROM judged
GROUP BY table_name, outcome
