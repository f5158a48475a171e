SELECT *
FROM silver_staff_assignment
WHERE staff_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id, order_id ORDER BY row_no) = 1
