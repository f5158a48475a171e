SELECT order_id, staff_id, assignment_timestamp, num_items, $amount(total_value) AS total_value,
    $hour_key(assignment_timestamp) AS assignment_time_id, 1::BIGINT AS orders_handled
FROM silver_staff_assignment
