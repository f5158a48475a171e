-- The line fact with lineage, less the two columns that come from the run's clock.
SELECT row_no, line_rows.order_item_id, line_rows.order_id, product_id, quantity,
    line_total::DOUBLE AS line_total, total_with_tax::DOUBLE AS total_with_tax, run_date AS file_date
FROM line_rows JOIN order_items USING (row_no)
