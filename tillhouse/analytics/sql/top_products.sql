SELECT product_id, (row_number() OVER (ORDER BY $total(line_total) DESC, product_id))::INT AS revenue_rank,
    first(order_item_name ORDER BY order_item_id) AS product_name, $total(line_total)::DOUBLE AS revenue,
    $total(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
FROM product_lines
GROUP BY product_id
QUALIFY revenue_rank <= 20
