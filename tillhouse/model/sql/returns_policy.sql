SELECT order_item_id, order_id, product_id, quantity,
    CASE sign(quantity) WHEN 1 THEN 'sale' WHEN -1 THEN 'return' ELSE 'adjustment' END AS line_kind,
    CASE WHEN quantity > 0 THEN unit_price END AS unit_price,
    if(line_kind = 'sale', coalesce(line_total, 0), 0)::DOUBLE AS sold_amount,
    if(line_kind = 'return', coalesce(-line_total, 0), 0)::DOUBLE AS returned_amount,
    if(line_kind = 'adjustment', coalesce(line_total, 0), 0)::DOUBLE AS adjusted_amount
FROM distinct_lines
