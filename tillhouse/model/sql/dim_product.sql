SELECT product_id, variation_id,
    first(order_item_name ORDER BY order_item_id) AS order_item_name,
    first(order_item_color ORDER BY order_item_id) AS order_item_color,
    first(order_item_size ORDER BY order_item_id) AS order_item_size,
    count(*) AS line_count, count(DISTINCT order_item_name) AS name_count
FROM product_lines
GROUP BY product_id, variation_id
