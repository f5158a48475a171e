SELECT row_no, run_date, order_id, $clean(store_name) AS store_name, staff_id,
    $clean(staff_name) AS staff_name, $integer(num_items) AS num_items,
    $money(total_value) AS total_value, $time(fecha) AS fecha,
    $time(post_date) AS assignment_timestamp, post_date
FROM orders_with_staff_assignment
