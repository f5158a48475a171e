SELECT order_id, fecha AS order_timestamp, fecha::DATE AS order_date, $hour_key(fecha) AS time_id,
    store_name, num_items, total_value, run_date
FROM typed_assignments
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
