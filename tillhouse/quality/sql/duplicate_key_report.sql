SELECT table_name, order_id, order_item_id, staff_id, assignment_timestamp, count(*) AS copies
FROM (
    SELECT 'silver_order_items' AS table_name, order_item_id FROM silver_order_items
    UNION ALL BY NAME
    SELECT 'silver_posts' AS table_name, order_id FROM silver_posts
    UNION ALL BY NAME
    SELECT 'silver_staff_assignment' AS table_name, order_id, staff_id, assignment_timestamp
    FROM silver_staff_assignment
    UNION ALL BY NAME
    SELECT 'fact_order_items' AS table_name, order_id, order_item_id FROM fact_order_items
    UNION ALL BY NAME
    SELECT 'fact_staff_orders' AS table_name, order_id, staff_id FROM fact_staff_orders
    UNION ALL BY NAME
    SELECT 'fact_orders_time' AS table_name, order_id FROM fact_orders_time
)
GROUP BY ALL
HAVING count(*) > 1
