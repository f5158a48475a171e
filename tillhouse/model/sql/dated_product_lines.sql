SELECT product_lines.*, order_date, store_name
FROM product_lines JOIN dim_order USING (order_id)
