SELECT 'silver_order_items' AS table_name, 'silver' AS layer, count(*) AS row_count,
    count(DISTINCT order_item_id) AS key_count, NULL::DOUBLE AS amount
FROM silver_order_items
UNION ALL
SELECT 'silver_order_itemmeta', 'silver', count(*), count(DISTINCT order_item_id), $total(line_total)
FROM silver_order_itemmeta
UNION ALL
SELECT 'silver_staff_assignment', 'silver', count(*), count(DISTINCT order_id), $total(total_value)
FROM silver_staff_assignment
UNION ALL
SELECT 'silver_posts', 'silver', count(*), count(DISTINCT order_id), NULL FROM silver_posts
UNION ALL
SELECT 'dim_order', 'gold', count(*), count(DISTINCT order_id), $total(total_value) FROM dim_order
UNION ALL
SELECT 'dim_time', 'gold', count(*), count(DISTINCT time_id), NULL FROM dim_time
UNION ALL
SELECT 'dim_staff', 'gold', count(*), count(DISTINCT staff_id), NULL FROM dim_staff
UNION ALL
SELECT 'fact_order_items', 'gold', count(*), count(DISTINCT order_item_id), $total(line_total)
FROM fact_order_items
UNION ALL
SELECT 'fact_orders_time', 'gold', count(*), count(DISTINCT order_id), NULL FROM fact_orders_time
UNION ALL
SELECT 'fact_staff_orders', 'gold', count(*), count(DISTINCT order_id), $total(total_value)
FROM fact_staff_orders
