SELECT * EXCLUDE (row_no)
FROM line_rows
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY row_no) = 1
