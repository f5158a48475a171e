WITH handlers AS (
    SELECT order_id, arg_max(staff_id, row_no) AS staff_id
    FROM silver_staff_assignment
    WHERE staff_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_item_id, l.order_id, product_id, order_item_name, order_item_color, order_item_size,
    quantity, line_total::DOUBLE AS line_total, total_with_tax::DOUBLE AS total_with_tax,
    o.store_name, o.order_date, order_hour_bucket, is_weekend, h.staff_id, staff_name_clean
FROM distinct_lines l
LEFT JOIN dim_order o ON o.order_id = l.order_id
LEFT JOIN dim_time t ON t.time_id = o.time_id
LEFT JOIN handlers h ON h.order_id = l.order_id
LEFT JOIN dim_staff s ON s.staff_id = h.staff_id
