SELECT ['size_color', 'size', 'color'][grouping(order_item_size, order_item_color) + 1] AS breakdown,
    order_item_size, order_item_color, count(*) AS line_count, $total(quantity)::BIGINT AS units,
    $total(line_total)::DOUBLE AS revenue,
    units / (SELECT nullif(sum(quantity), 0) FROM product_lines) AS unit_share
FROM product_lines
GROUP BY GROUPING SETS ((order_item_size), (order_item_color), (order_item_size, order_item_color))
