WITH updates AS (
    SELECT row_no, order_item_id, $clean(meta_key) AS name, meta_value AS text
    FROM order_itemmeta
    WHERE order_item_id IS NOT NULL AND meta_value IS NOT NULL
)
SELECT order_item_id,
    arg_max(text, row_no) FILTER (name = '_line_subtotal') AS line_subtotal,
    arg_max(text, row_no) FILTER (name = '_line_subtotal_tax') AS line_subtotal_tax,
    arg_max(text, row_no) FILTER (name = '_line_tax') AS line_tax,
    arg_max(text, row_no) FILTER (name = '_line_total') AS line_total,
    arg_max(text, row_no) FILTER (name = '_product_id') AS product_id,
    arg_max(text, row_no) FILTER (name = '_qty') AS quantity,
    arg_max(text, row_no) FILTER (name = '_variation_id') AS variation_id,
    count(*) AS update_count
FROM updates
WHERE name IN (
    '_line_subtotal', '_line_subtotal_tax', '_line_tax', '_line_total',
    '_product_id', '_qty', '_variation_id'
)
GROUP BY order_item_id
