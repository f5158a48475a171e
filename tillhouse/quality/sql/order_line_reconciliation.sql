SELECT order_id, num_items, total_value::DOUBLE AS total_value, count(order_item_id) AS line_count,
    $total(quantity)::BIGINT AS line_units, $total(total_with_tax)::DOUBLE AS line_value,
    num_items - line_units AS units_gap, (o.total_value - $total(total_with_tax))::DOUBLE AS value_gap,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN units_gap IS NULL OR value_gap IS NULL THEN 'unknown'
        WHEN units_gap <> 0 OR abs(o.total_value - $total(total_with_tax)) > 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS status
FROM dim_order o LEFT JOIN distinct_lines USING (order_id)
GROUP BY order_id, num_items, o.total_value
