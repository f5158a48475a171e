SELECT * EXCLUDE (run_date) REPLACE ($amount(total_value) AS total_value)
FROM first_order_rows
WHERE order_timestamp IS NOT NULL
