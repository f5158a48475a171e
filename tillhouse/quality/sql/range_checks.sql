WITH bounds (table_name, column_name, low, high) AS (
    VALUES ('fact_order_items', 'quantity', 1, 100), ('fact_order_items', 'line_total', 0, 5000),
        ('fact_order_items', 'unit_price', 0, 1000), ('dim_order', 'num_items', 0, 500),
        ('dim_order', 'total_value', 0, 10000), ('dim_time', 'order_month', 1, 12),
        ('dim_time', 'order_hour', 0, 23)
), cells (column_name, v) AS (
    SELECT 'quantity', quantity::DOUBLE FROM fact_order_items
    UNION ALL SELECT 'line_total', line_total FROM fact_order_items
    UNION ALL SELECT 'unit_price', unit_price FROM fact_order_items
    UNION ALL SELECT 'num_items', num_items FROM dim_order
    UNION ALL SELECT 'total_value', total_value FROM dim_order
    UNION ALL SELECT 'order_month', order_month FROM dim_time
    UNION ALL SELECT 'order_hour', order_hour FROM dim_time
)
SELECT table_name, column_name, count(v) AS checked, count(*) FILTER (v < low) AS too_low,
    count(*) FILTER (v > high) AS too_high, min(v) AS min_value, max(v) AS max_value,
    too_low + too_high = 0 AS passed
FROM bounds LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
