SELECT row_no, run_date, order_id, order_id_x, order_id_y,
    order_id_x IS DISTINCT FROM order_id AS x_differs, order_id_y IS DISTINCT FROM order_id AS y_differs
FROM orders_with_staff_assignment
WHERE x_differs OR y_differs
