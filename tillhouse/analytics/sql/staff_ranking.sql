SELECT staff_id, staff_name_clean, dim_staff.store_name, count(*) AS orders_handled,
    $total(num_items)::BIGINT AS item_count, $total(total_value)::DOUBLE AS handled_value,
    row_number() OVER (ORDER BY count(*) DESC, $total(total_value) DESC, staff_id) AS staff_rank
FROM handled_orders JOIN dim_staff USING (staff_id)
GROUP BY 1, 2, 3
