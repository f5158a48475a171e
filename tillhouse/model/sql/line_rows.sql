SELECT row_no, order_item_id, order_id, product_id, variation_id, order_item_name, order_item_color,
    order_item_size, quantity, line_total, line_tax, line_subtotal, line_subtotal_tax,
    line_total::DOUBLE / nullif(quantity, 0) AS unit_price,
    coalesce(line_total + line_tax, line_total, line_tax) AS total_with_tax
FROM silver_order_items LEFT JOIN silver_order_itemmeta USING (order_item_id)
