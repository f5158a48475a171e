SELECT 'fact_order_items → dim_order' AS relationship, order_id AS key_value, order_id, order_item_id,
    NULL::BIGINT AS staff_id, NULL::TIMESTAMP AS event_time,
    (order_id IN (SELECT order_id FROM dim_order)) IS NOT TRUE AS is_orphan
FROM fact_order_items
UNION ALL
SELECT 'fact_orders_time → dim_order', order_id, order_id, NULL, NULL, order_timestamp,
    (order_id IN (SELECT order_id FROM dim_order)) IS NOT TRUE
FROM fact_orders_time
UNION ALL
SELECT 'fact_staff_orders → dim_order', order_id, order_id, NULL, staff_id, assignment_timestamp,
    (order_id IN (SELECT order_id FROM dim_order)) IS NOT TRUE
FROM fact_staff_orders
UNION ALL
SELECT 'fact_orders_time → dim_time', time_id, order_id, NULL, NULL, order_timestamp,
    (time_id IN (SELECT time_id FROM dim_time)) IS NOT TRUE
FROM fact_orders_time
UNION ALL
SELECT 'fact_staff_orders → dim_time', assignment_time_id, order_id, NULL, staff_id, assignment_timestamp,
    (assignment_time_id IN (SELECT time_id FROM dim_time)) IS NOT TRUE
FROM fact_staff_orders
UNION ALL
SELECT 'fact_staff_orders → dim_staff', staff_id, order_id, NULL, staff_id, assignment_timestamp,
    (staff_id IN (SELECT staff_id FROM dim_staff)) IS NOT TRUE
FROM fact_staff_orders
