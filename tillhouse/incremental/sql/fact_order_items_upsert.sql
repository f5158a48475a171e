SELECT * EXCLUDE (row_no) REPLACE (
    $amount(line_total) AS line_total, $amount(line_tax) AS line_tax,
    $amount(line_subtotal) AS line_subtotal, $amount(line_subtotal_tax) AS line_subtotal_tax,
    $amount(total_with_tax) AS total_with_tax
)
FROM line_rows
WHERE order_item_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_item_id)
