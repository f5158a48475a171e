SELECT run_date, order_id, fecha AS order_timestamp, fecha::DATE AS order_date, $hour_key(fecha) AS time_id,
    store_name, num_items, total_value::DOUBLE AS total_value
FROM snapshot_orders JOIN run_statuses USING (run_date)
WHERE status = 'published'
