SELECT order_date, count(order_id) AS order_count, $total(total_value) AS revenue
FROM order_calendar LEFT JOIN dim_order USING (order_date)
GROUP BY order_date
