SELECT typed.* REPLACE (
    typed.line_subtotal::DOUBLE AS line_subtotal, typed.line_subtotal_tax::DOUBLE AS line_subtotal_tax,
    typed.line_tax::DOUBLE AS line_tax, typed.line_total::DOUBLE AS line_total
), update_count
FROM silver_order_itemmeta typed JOIN chosen_meta_values USING (order_item_id)
