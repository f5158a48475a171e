SELECT row_no, order_item_id, order_id, run_date, resolved_on, (resolved_on - run_date)::INT AS wait_days
FROM order_items
LEFT JOIN (
    SELECT order_id, min(run_date) AS resolved_on FROM orders_with_staff_assignment GROUP BY order_id
) USING (order_id)
WHERE (resolved_on <= run_date) IS NOT TRUE
