SELECT product_id, order_item_size,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(sum(line_total) FILTER (quantity > 0), 0)::DOUBLE AS sold_amount,
    coalesce(-sum(line_total) FILTER (quantity < 0), 0)::DOUBLE AS returned_amount,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM product_lines
GROUP BY 1, 2
