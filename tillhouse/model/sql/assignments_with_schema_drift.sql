WITH typed AS (
    SELECT *, $integer(order_id) AS main_id, $integer(order_id_x) AS x, $integer(order_id_y) AS y,
        $money(total_value) AS amount
    FROM named_fields
    WHERE dataset = 'orders_with_staff_assignment'
)
SELECT row_no, run_date, main_id AS order_id, $clean(store_name) AS store_name,
    $integer(staff_id) AS staff_id, $clean(staff_name) AS staff_name,
    $integer(num_items) AS num_items, $amount(amount) AS total_value, $time(fecha) AS fecha,
    $time(post_date) AS assignment_timestamp, till_code,
    CASE WHEN list_has_all(column_names, ['order_id', 'order_id_x', 'order_id_y'])
        THEN x IS NOT DISTINCT FROM main_id AND y IS NOT DISTINCT FROM main_id
    END AS ids_agree
FROM typed
