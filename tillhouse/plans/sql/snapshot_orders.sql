SELECT *
FROM assignments_with_schema_drift
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY row_no) = 1
